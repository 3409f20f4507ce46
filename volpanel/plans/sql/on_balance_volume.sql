-- Running on-balance volume and its change over n rows.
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
           sum(CASE WHEN close > pc THEN volume WHEN close < pc THEN -volume ELSE 0 END)
               OVER (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS obv
    FROM l1b
)
SELECT act_symbol, date, CAST(obv AS BIGINT) AS OBV,
       CAST(obv - lag(obv, 10) OVER w AS BIGINT) AS OBV_change_10,
       CAST(obv - lag(obv, 30) OVER w AS BIGINT) AS OBV_change_30,
       CAST(obv - lag(obv, 90) OVER w AS BIGINT) AS OBV_change_90
FROM l2
WINDOW w AS (PARTITION BY act_symbol ORDER BY date)
