-- Date span, trading days, symbols and rows of the adjusted bars and of the complete panel.
SELECT 'raw' AS stage, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS trading_days, count(DISTINCT act_symbol) AS symbols, count(*) AS rows
FROM ({{split_adjusted_bars}})
UNION ALL
SELECT 'complete', min(date), max(date), count(DISTINCT date), count(DISTINCT act_symbol), count(*)
FROM ({{complete_symbol_bars}})
