-- Bars of every symbol dated between 2012-01-01 and 2024-08-01, both ends included.
SELECT date, act_symbol, open, high, low, close, volume
FROM daily_bars
WHERE date >= DATE '2012-01-01' AND date <= DATE '2024-08-01'
