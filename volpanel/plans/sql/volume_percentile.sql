-- Share of the last n rows whose volume exceeded its own rolling median.
WITH b AS ({{complete_symbol_bars}}),
l1 AS (
    SELECT *,
           lag(close) OVER w AS pc,
           lag(open) OVER w AS po,
           (high + low + close) / 3 AS tp
    FROM b
    WINDOW w AS (PARTITION BY act_symbol ORDER BY date)
),
l1b AS (SELECT *, ln(close / pc) AS r FROM l1),
l2 AS (
    SELECT *,
           CASE WHEN count(volume) OVER w10 = 10 THEN CASE WHEN volume > quantile_cont(CAST(volume AS DOUBLE), 0.5) OVER w10 THEN 1.0 ELSE 0.0 END END AS above_10,
           CASE WHEN count(volume) OVER w30 = 30 THEN CASE WHEN volume > quantile_cont(CAST(volume AS DOUBLE), 0.5) OVER w30 THEN 1.0 ELSE 0.0 END END AS above_30,
           CASE WHEN count(volume) OVER w90 = 90 THEN CASE WHEN volume > quantile_cont(CAST(volume AS DOUBLE), 0.5) OVER w90 THEN 1.0 ELSE 0.0 END END AS above_90
    FROM l1b
    WINDOW w AS (PARTITION BY act_symbol ORDER BY date),
       w10 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       w90 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
)
SELECT act_symbol, date,
       100 * (CASE WHEN count(above_10) OVER w10 = 10 THEN avg(above_10) OVER w10 END) AS VolumePercentile_10,
       100 * (CASE WHEN count(above_30) OVER w30 = 30 THEN avg(above_30) OVER w30 END) AS VolumePercentile_30,
       100 * (CASE WHEN count(above_90) OVER w90 = 90 THEN avg(above_90) OVER w90 END) AS VolumePercentile_90
FROM l2
WINDOW w AS (PARTITION BY act_symbol ORDER BY date),
       w10 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       w90 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
