-- Simple and exponential moving averages of the close and their ratio.
WITH e AS ({{parts/close_ema}}),
s AS (
    SELECT *,
           CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS SMA_10,
           CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS SMA_30,
           CASE WHEN count(close) OVER w90 = 90 THEN avg(close) OVER w90 END AS SMA_90
    FROM e
    WINDOW w10 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
           w90 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
)
SELECT act_symbol, date,
       SMA_10, e10 AS EMA_10, SMA_10 / e10 AS SMA_EMA_ratio_10,
       SMA_30, e30 AS EMA_30, SMA_30 / e30 AS SMA_EMA_ratio_30,
       SMA_90, e90 AS EMA_90, SMA_90 / e90 AS SMA_EMA_ratio_90
FROM s
