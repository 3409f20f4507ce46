-- Rolling sample standard deviation of the close over n rows.
WITH b AS ({{complete_symbol_bars}}),
l1 AS (
    SELECT *,
           lag(close) OVER w AS pc,
           lag(open) OVER w AS po,
           (high + low + close) / 3 AS tp
    FROM b
    WINDOW w AS (PARTITION BY act_symbol ORDER BY date)
),
l1b AS (SELECT *, ln(close / pc) AS r FROM l1)
SELECT act_symbol, date,
       CASE WHEN count(close) OVER w10 = 10 THEN stddev_samp(close) OVER w10 END AS STD_10,
       CASE WHEN count(close) OVER w30 = 30 THEN stddev_samp(close) OVER w30 END AS STD_30,
       CASE WHEN count(close) OVER w90 = 90 THEN stddev_samp(close) OVER w90 END AS STD_90
FROM l1b
WINDOW w AS (PARTITION BY act_symbol ORDER BY date),
       w10 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       w90 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
