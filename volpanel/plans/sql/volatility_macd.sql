-- Realized return volatility over 12 and 26 rows, their difference and its span-9
-- exponential mean, which starts at the first non-null difference.
WITH RECURSIVE b AS ({{complete_symbol_bars}}),
r AS (
    SELECT act_symbol, date,
           ln(close / lag(close) OVER (PARTITION BY act_symbol ORDER BY date)) AS r
    FROM b
),
v AS (
    SELECT act_symbol, date,
           CASE WHEN count(r) OVER w12 = 12 THEN stddev_samp(r) OVER w12 END AS vol_12,
           CASE WHEN count(r) OVER w26 = 26 THEN stddev_samp(r) OVER w26 END AS vol_26
    FROM r
    WINDOW w12 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
           w26 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 25 PRECEDING AND CURRENT ROW)
),
l AS (
    SELECT *, vol_12 - vol_26 AS line,
           row_number() OVER (PARTITION BY act_symbol ORDER BY date) AS rn
    FROM v
),
firsts AS (SELECT act_symbol, min(rn) AS rn FROM l WHERE line IS NOT NULL GROUP BY act_symbol),
sig AS (
    SELECT l.act_symbol, l.rn, l.line AS signal
    FROM l JOIN firsts f ON f.act_symbol = l.act_symbol AND f.rn = l.rn
    UNION ALL
    SELECT l.act_symbol, l.rn, (1 - 2.0 / 10) * sig.signal + 2.0 / 10 * l.line
    FROM sig JOIN l ON l.act_symbol = sig.act_symbol AND l.rn = sig.rn + 1
)
SELECT l.act_symbol, l.date, l.vol_12, l.vol_26, l.line AS vol_macd_line,
       sig.signal AS vol_signal_line, l.line - sig.signal AS vol_macd_hist
FROM l LEFT JOIN sig ON sig.act_symbol = l.act_symbol AND sig.rn = l.rn
