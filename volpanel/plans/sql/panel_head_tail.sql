-- The first and last five distinct bars of each symbol by date.
WITH d AS (SELECT DISTINCT * FROM daily_bars),
r AS (
    SELECT *, row_number() OVER (PARTITION BY act_symbol ORDER BY date) AS up,
              row_number() OVER (PARTITION BY act_symbol ORDER BY date DESC) AS down
    FROM d
)
SELECT 'head' AS "end", CAST(up AS INTEGER) AS position, date, act_symbol, open, high, low, close, volume
FROM r WHERE up <= 5
UNION ALL
SELECT 'tail', CAST(down AS INTEGER), date, act_symbol, open, high, low, close, volume
FROM r WHERE down <= 5
