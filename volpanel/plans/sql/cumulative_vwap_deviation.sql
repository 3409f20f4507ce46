-- Close minus the volume-weighted typical price since the symbol's first row.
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
           sum(tp * volume) OVER c / sum(CAST(volume AS DOUBLE)) OVER c AS cum_vwap
    FROM l1b
    WINDOW c AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT act_symbol, date, cum_vwap AS CumVWAP, close - cum_vwap AS CumVWAP_deviation
FROM l2
