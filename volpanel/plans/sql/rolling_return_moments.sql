-- Rolling skewness and excess kurtosis of log returns.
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
           r - (CASE WHEN count(r) OVER w10 = 10 THEN avg(r) OVER w10 END) AS e_10,
           CASE WHEN count(r) OVER w10 = 10 THEN stddev_samp(r) OVER w10 END AS s_10,
           r - (CASE WHEN count(r) OVER w30 = 30 THEN avg(r) OVER w30 END) AS e_30,
           CASE WHEN count(r) OVER w30 = 30 THEN stddev_samp(r) OVER w30 END AS s_30,
           r - (CASE WHEN count(r) OVER w90 = 90 THEN avg(r) OVER w90 END) AS e_90,
           CASE WHEN count(r) OVER w90 = 90 THEN stddev_samp(r) OVER w90 END AS s_90
    FROM l1b
    WINDOW w AS (PARTITION BY act_symbol ORDER BY date),
       w10 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       w90 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
)
SELECT act_symbol, date,
       (CASE WHEN count(pow(e_10, 3)) OVER w10 = 10 THEN avg(pow(e_10, 3)) OVER w10 END) / pow(s_10, 3) AS Skewness_10,
       (CASE WHEN count(pow(e_10, 4)) OVER w10 = 10 THEN avg(pow(e_10, 4)) OVER w10 END) / pow(s_10, 4) - 3 AS Kurtosis_10,
       (CASE WHEN count(pow(e_30, 3)) OVER w30 = 30 THEN avg(pow(e_30, 3)) OVER w30 END) / pow(s_30, 3) AS Skewness_30,
       (CASE WHEN count(pow(e_30, 4)) OVER w30 = 30 THEN avg(pow(e_30, 4)) OVER w30 END) / pow(s_30, 4) - 3 AS Kurtosis_30,
       (CASE WHEN count(pow(e_90, 3)) OVER w90 = 90 THEN avg(pow(e_90, 3)) OVER w90 END) / pow(s_90, 3) AS Skewness_90,
       (CASE WHEN count(pow(e_90, 4)) OVER w90 = 90 THEN avg(pow(e_90, 4)) OVER w90 END) / pow(s_90, 4) - 3 AS Kurtosis_90
FROM l2
WINDOW w AS (PARTITION BY act_symbol ORDER BY date),
       w10 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       w90 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
