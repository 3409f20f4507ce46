-- Yang-Zhang style volatility as it stood n rows earlier.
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
l2 AS (SELECT *, ln(close / po) AS a, ln(open / pc) AS bo FROM l1b),
l3 AS (
    SELECT act_symbol, date,
           sqrt((0.34 / (1 + (10 + 1) / (10 - 1.0))) * (CASE WHEN count(a) OVER w10 = 10 THEN var_samp(a) OVER w10 END) + (1 - (0.34 / (1 + (10 + 1) / (10 - 1.0)))) * (CASE WHEN count(bo) OVER w10 = 10 THEN var_samp(bo) OVER w10 END) + (CASE WHEN count(r) OVER w10 = 10 THEN var_samp(r) OVER w10 END)) AS YZVol_10,
           sqrt((0.34 / (1 + (30 + 1) / (30 - 1.0))) * (CASE WHEN count(a) OVER w30 = 30 THEN var_samp(a) OVER w30 END) + (1 - (0.34 / (1 + (30 + 1) / (30 - 1.0)))) * (CASE WHEN count(bo) OVER w30 = 30 THEN var_samp(bo) OVER w30 END) + (CASE WHEN count(r) OVER w30 = 30 THEN var_samp(r) OVER w30 END)) AS YZVol_30,
           sqrt((0.34 / (1 + (90 + 1) / (90 - 1.0))) * (CASE WHEN count(a) OVER w90 = 90 THEN var_samp(a) OVER w90 END) + (1 - (0.34 / (1 + (90 + 1) / (90 - 1.0)))) * (CASE WHEN count(bo) OVER w90 = 90 THEN var_samp(bo) OVER w90 END) + (CASE WHEN count(r) OVER w90 = 90 THEN var_samp(r) OVER w90 END)) AS YZVol_90
    FROM l2
    WINDOW w AS (PARTITION BY act_symbol ORDER BY date),
       w10 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       w90 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
)
SELECT act_symbol, date,
       lag(YZVol_10, 10) OVER w AS YZVol_10_lag,
       lag(YZVol_30, 30) OVER w AS YZVol_30_lag,
       lag(YZVol_90, 90) OVER w AS YZVol_90_lag
FROM l3
WINDOW w AS (PARTITION BY act_symbol ORDER BY date)
