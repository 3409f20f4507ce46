-- Feature rows whose forecast target is finite and below 100.
SELECT act_symbol, date, YZVol_30_future AS target
FROM ({{parts/feature_rows}})
WHERE YZVol_30_future IS NOT NULL AND NOT isnan(YZVol_30_future) AND NOT isinf(YZVol_30_future) AND YZVol_30_future < 100
