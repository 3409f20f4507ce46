-- Parkinson volatility as a daily figure.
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
l2 AS (SELECT *, pow(ln(high / low), 2) / (4 * ln(2)) AS pk FROM l1b)
SELECT act_symbol, date,
       sqrt(CASE WHEN count(pk) OVER w10 = 10 THEN avg(pk) OVER w10 END) AS ParkinsonDailyVol_10,
       sqrt(CASE WHEN count(pk) OVER w30 = 30 THEN avg(pk) OVER w30 END) AS ParkinsonDailyVol_30,
       sqrt(CASE WHEN count(pk) OVER w90 = 90 THEN avg(pk) OVER w90 END) AS ParkinsonDailyVol_90
FROM l2
WINDOW w AS (PARTITION BY act_symbol ORDER BY date),
       w10 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       w90 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
