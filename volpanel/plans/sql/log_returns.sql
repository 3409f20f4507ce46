-- Daily log return of the close per symbol in date order; null on a symbol's first row.
SELECT act_symbol, date, close,
       ln(close / lag(close) OVER (PARTITION BY act_symbol ORDER BY date)) AS log_returns
FROM ({{complete_symbol_bars}})
