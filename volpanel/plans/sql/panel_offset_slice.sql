-- Ten distinct bars of each symbol from position 150 on, counted from 0 by date.
SELECT CAST(position AS INTEGER) AS position, date, act_symbol, open, high, low, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY act_symbol ORDER BY date) - 1 AS position
      FROM (SELECT DISTINCT * FROM daily_bars))
WHERE position BETWEEN 150 AND 159
