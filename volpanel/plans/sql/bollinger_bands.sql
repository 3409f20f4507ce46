-- Twenty-row Bollinger bands of the close at two standard deviations.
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
       (CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END) + 2 * (CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END) AS BB_Upper_20,
       CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS BB_Middle_20,
       (CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END) - 2 * (CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END) AS BB_Lower_20
FROM l1b
WINDOW w AS (PARTITION BY act_symbol ORDER BY date),
       w20 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
