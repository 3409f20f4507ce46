-- Spreads of rolling linear quantiles of log returns.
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
       (CASE WHEN count(r) OVER w10 = 10 THEN quantile_cont(r, 0.95) OVER w10 END) - (CASE WHEN count(r) OVER w10 = 10 THEN quantile_cont(r, 0.05) OVER w10 END) AS QuantileSpread_10_Extreme,
       (CASE WHEN count(r) OVER w10 = 10 THEN quantile_cont(r, 0.75) OVER w10 END) - (CASE WHEN count(r) OVER w10 = 10 THEN quantile_cont(r, 0.25) OVER w10 END) AS QuantileSpread_10_IQR,
       (CASE WHEN count(r) OVER w30 = 30 THEN quantile_cont(r, 0.95) OVER w30 END) - (CASE WHEN count(r) OVER w30 = 30 THEN quantile_cont(r, 0.05) OVER w30 END) AS QuantileSpread_30_Extreme,
       (CASE WHEN count(r) OVER w30 = 30 THEN quantile_cont(r, 0.75) OVER w30 END) - (CASE WHEN count(r) OVER w30 = 30 THEN quantile_cont(r, 0.25) OVER w30 END) AS QuantileSpread_30_IQR,
       (CASE WHEN count(r) OVER w90 = 90 THEN quantile_cont(r, 0.95) OVER w90 END) - (CASE WHEN count(r) OVER w90 = 90 THEN quantile_cont(r, 0.05) OVER w90 END) AS QuantileSpread_90_Extreme,
       (CASE WHEN count(r) OVER w90 = 90 THEN quantile_cont(r, 0.75) OVER w90 END) - (CASE WHEN count(r) OVER w90 = 90 THEN quantile_cont(r, 0.25) OVER w90 END) AS QuantileSpread_90_IQR
FROM l1b
WINDOW w AS (PARTITION BY act_symbol ORDER BY date),
       w10 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       w90 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
