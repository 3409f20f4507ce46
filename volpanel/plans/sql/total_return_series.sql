-- Returns over distinct adjusted bars with the dividends since the previous bar, and their running product.
WITH f AS ({{split_factors}}),
bars AS (
    SELECT *, lag(date) OVER w AS before_date, lag(close) OVER w AS before_close
    FROM (SELECT DISTINCT act_symbol, date, close FROM ({{split_adjusted_bars}}) WHERE close IS NOT NULL)
    WINDOW w AS (PARTITION BY act_symbol ORDER BY date)
),
events AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM dividends WHERE amount IS NOT NULL)),
paid AS (
    SELECT e.act_symbol, e.ex_date, e.amount / coalesce(product(f.factor), 1.0) AS amount
    FROM events e LEFT JOIN f ON f.act_symbol = e.act_symbol AND f.ex_date > e.ex_date
    GROUP BY e.id, e.act_symbol, e.ex_date, e.amount
),
matched AS (
    SELECT b.act_symbol, b.date, b.close, b.before_close, coalesce(sum(p.amount), 0.0) AS dividend
    FROM bars b LEFT JOIN paid p
      ON p.act_symbol = b.act_symbol AND p.ex_date > b.before_date AND p.ex_date <= b.date
    GROUP BY ALL
)
SELECT act_symbol, date, close, dividend, (close + dividend) / before_close - 1 AS total_return,
       product(coalesce((close + dividend) / before_close, 1.0)) OVER (PARTITION BY act_symbol ORDER BY date) AS total_return_index
FROM matched
