-- Price MACD: EMA_12 - EMA_26 of the close, its span-9 exponential mean and the difference.
WITH RECURSIVE e AS ({{parts/close_ema}}),
l AS (SELECT act_symbol, date, rn, e12 - e26 AS line FROM e),
sig AS (
    SELECT act_symbol, rn, line AS signal FROM l WHERE rn = 1
    UNION ALL
    SELECT l.act_symbol, l.rn, (1 - 2.0 / 10) * sig.signal + 2.0 / 10 * l.line
    FROM sig JOIN l ON l.act_symbol = sig.act_symbol AND l.rn = sig.rn + 1
)
SELECT l.act_symbol, l.date, l.line AS macd_line, sig.signal AS signal_line,
       l.line - sig.signal AS macd_histogram
FROM l JOIN sig ON sig.act_symbol = l.act_symbol AND sig.rn = l.rn
