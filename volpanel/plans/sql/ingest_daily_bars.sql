-- Raw daily bars with their declared columns.
SELECT CAST(date AS DATE) AS date, act_symbol, open, high, low, close, CAST(volume AS BIGINT) AS volume
FROM daily_bars
