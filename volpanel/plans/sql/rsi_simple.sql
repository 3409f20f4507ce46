-- RSI from simple rolling means of gains and losses.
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
           CASE WHEN pc IS NULL THEN 0.0 WHEN close - pc > 0 THEN close - pc ELSE 0.0 END AS gain,
           CASE WHEN pc IS NULL THEN 0.0 WHEN close - pc < 0 THEN pc - close ELSE 0.0 END AS loss
    FROM l1b
)
SELECT act_symbol, date,
       100 - 100 / (1 + (CASE WHEN count(gain) OVER w10 = 10 THEN avg(gain) OVER w10 END) / (CASE WHEN count(loss) OVER w10 = 10 THEN avg(loss) OVER w10 END)) AS RSI_10,
       100 - 100 / (1 + (CASE WHEN count(gain) OVER w30 = 30 THEN avg(gain) OVER w30 END) / (CASE WHEN count(loss) OVER w30 = 30 THEN avg(loss) OVER w30 END)) AS RSI_30,
       100 - 100 / (1 + (CASE WHEN count(gain) OVER w90 = 90 THEN avg(gain) OVER w90 END) / (CASE WHEN count(loss) OVER w90 = 90 THEN avg(loss) OVER w90 END)) AS RSI_90
FROM l2
WINDOW w AS (PARTITION BY act_symbol ORDER BY date),
       w10 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       w90 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
