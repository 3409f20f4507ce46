-- Symbols with at least floor(70% of the period's trading days) feature rows in the period.
WITH p AS (
    SELECT act_symbol, date FROM ({{parts/feature_rows}})
    WHERE date >= DATE '2012-01-01' AND date <= DATE '2024-08-01'
),
req AS (SELECT CAST(floor(count(DISTINCT date) * 70 / 100.0) AS BIGINT) AS required_rows FROM p)
SELECT act_symbol, count(*) AS rows_in_period, any_value(req.required_rows) AS required_rows
FROM p, req
GROUP BY act_symbol
HAVING count(*) >= any_value(req.required_rows)
