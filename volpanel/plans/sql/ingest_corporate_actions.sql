-- Split and dividend records stacked into one event list.
SELECT 'split' AS event, act_symbol, ex_date, to_factor, for_factor, CAST(NULL AS DOUBLE) AS amount
FROM stock_splits
UNION ALL
SELECT 'dividend' AS event, act_symbol, ex_date, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), amount
FROM dividends
