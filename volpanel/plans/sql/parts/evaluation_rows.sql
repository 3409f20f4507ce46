-- Feature rows dated in [2012-01-01, 2024-09-01) with a finite target, the fallback
-- forecast (YZVol_10) as the model.
SELECT *, YZVol_30_future AS target, YZVol_10 AS model
FROM ({{parts/feature_rows}})
WHERE date >= DATE '2012-01-01' AND date < DATE '2024-09-01'
  AND YZVol_30_future IS NOT NULL AND NOT isnan(YZVol_30_future) AND NOT isinf(YZVol_30_future)
