-- The fallback forecast of each evaluation row: the trailing 10-row Yang-Zhang volatility.
SELECT act_symbol, date, YZVol_10 AS forecast, 'yz10' AS source FROM ({{parts/evaluation_rows}})
