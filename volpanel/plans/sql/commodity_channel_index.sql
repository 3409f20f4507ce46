-- Commodity channel index with each row's own window mean.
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
           tp - (CASE WHEN count(tp) OVER w10 = 10 THEN avg(tp) OVER w10 END) AS d_10,
           tp - (CASE WHEN count(tp) OVER w30 = 30 THEN avg(tp) OVER w30 END) AS d_30,
           tp - (CASE WHEN count(tp) OVER w90 = 90 THEN avg(tp) OVER w90 END) AS d_90
    FROM l1b
    WINDOW w AS (PARTITION BY act_symbol ORDER BY date),
       w10 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       w90 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
)
SELECT act_symbol, date,
       d_10 / (0.015 * (CASE WHEN count(abs(d_10)) OVER w10 = 10 THEN avg(abs(d_10)) OVER w10 END)) AS CCI_10,
       d_30 / (0.015 * (CASE WHEN count(abs(d_30)) OVER w30 = 30 THEN avg(abs(d_30)) OVER w30 END)) AS CCI_30,
       d_90 / (0.015 * (CASE WHEN count(abs(d_90)) OVER w90 = 90 THEN avg(abs(d_90)) OVER w90 END)) AS CCI_90
FROM l2
WINDOW w AS (PARTITION BY act_symbol ORDER BY date),
       w10 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       w90 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
