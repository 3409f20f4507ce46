-- Exponential means of the close (spans 10, 30, 90, 12, 26) per symbol, by a recursive
-- walk over each symbol's rows in date order: y = close on the first row, then
-- y = (1 - a) * previous y + a * close with a = 2 / (span + 1).
WITH RECURSIVE b AS (
    SELECT act_symbol, date, close,
           row_number() OVER (PARTITION BY act_symbol ORDER BY date) AS rn
    FROM ({{complete_symbol_bars}})
),
e AS (
    SELECT act_symbol, rn, close AS e10, close AS e30, close AS e90, close AS e12, close AS e26
    FROM b WHERE rn = 1
    UNION ALL
    SELECT b.act_symbol, b.rn,
           (1 - 2.0 / 11) * e.e10 + 2.0 / 11 * b.close,
           (1 - 2.0 / 31) * e.e30 + 2.0 / 31 * b.close,
           (1 - 2.0 / 91) * e.e90 + 2.0 / 91 * b.close,
           (1 - 2.0 / 13) * e.e12 + 2.0 / 13 * b.close,
           (1 - 2.0 / 27) * e.e26 + 2.0 / 27 * b.close
    FROM e JOIN b ON b.act_symbol = e.act_symbol AND b.rn = e.rn + 1
)
SELECT b.act_symbol, b.date, b.close, b.rn, e.e10, e.e30, e.e90, e.e12, e.e26
FROM b JOIN e ON e.act_symbol = b.act_symbol AND e.rn = b.rn
