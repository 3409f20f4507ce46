-- Ichimoku lines from rolling midpoints of highs and lows.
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
    SELECT *, ((CASE WHEN count(high) OVER w9 = 9 THEN max(high) OVER w9 END) + (CASE WHEN count(low) OVER w9 = 9 THEN CASE WHEN isnan(max(low) OVER w9) THEN 'NaN'::DOUBLE ELSE min(low) OVER w9 END END)) / 2 AS mid_9, ((CASE WHEN count(high) OVER w26 = 26 THEN max(high) OVER w26 END) + (CASE WHEN count(low) OVER w26 = 26 THEN CASE WHEN isnan(max(low) OVER w26) THEN 'NaN'::DOUBLE ELSE min(low) OVER w26 END END)) / 2 AS mid_26, ((CASE WHEN count(high) OVER w52 = 52 THEN max(high) OVER w52 END) + (CASE WHEN count(low) OVER w52 = 52 THEN CASE WHEN isnan(max(low) OVER w52) THEN 'NaN'::DOUBLE ELSE min(low) OVER w52 END END)) / 2 AS mid_52
    FROM l1b
    WINDOW w AS (PARTITION BY act_symbol ORDER BY date),
       w9 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 8 PRECEDING AND CURRENT ROW),
       w26 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 25 PRECEDING AND CURRENT ROW),
       w52 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)
)
SELECT act_symbol, date,
       mid_9 AS Tenkan_Sen,
       mid_26 AS Kijun_Sen,
       lag((mid_9 + mid_26) / 2, 26) OVER w AS Senkou_Span_A,
       lag(mid_52, 26) OVER w AS Senkou_Span_B,
       lead(close, 26) OVER w AS Chikou_Span
FROM l2
WINDOW w AS (PARTITION BY act_symbol ORDER BY date)
