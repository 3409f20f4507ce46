-- Width of the rolling high-low channel.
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
       (CASE WHEN count(high) OVER w10 = 10 THEN max(high) OVER w10 END) - (CASE WHEN count(low) OVER w10 = 10 THEN CASE WHEN isnan(max(low) OVER w10) THEN 'NaN'::DOUBLE ELSE min(low) OVER w10 END END) AS DonchianRange_10,
       (CASE WHEN count(high) OVER w30 = 30 THEN max(high) OVER w30 END) - (CASE WHEN count(low) OVER w30 = 30 THEN CASE WHEN isnan(max(low) OVER w30) THEN 'NaN'::DOUBLE ELSE min(low) OVER w30 END END) AS DonchianRange_30,
       (CASE WHEN count(high) OVER w90 = 90 THEN max(high) OVER w90 END) - (CASE WHEN count(low) OVER w90 = 90 THEN CASE WHEN isnan(max(low) OVER w90) THEN 'NaN'::DOUBLE ELSE min(low) OVER w90 END END) AS DonchianRange_90
FROM l1b
WINDOW w AS (PARTITION BY act_symbol ORDER BY date),
       w10 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       w90 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
