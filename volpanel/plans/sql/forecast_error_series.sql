-- Per date: the forecast and each top predictor with its absolute error and mean error.
WITH e AS ({{parts/evaluation_rows}}),
s AS ({{parts/scaled_long}}),
chosen AS ({{top_predictors}}),
rows_ AS (
    SELECT act_symbol, date, 'model' AS series, target, close, model AS value FROM e
    UNION ALL
    SELECT s.act_symbol, s.date, s.predictor, s.target, s.close, s.value
    FROM s JOIN chosen c ON c.act_symbol = s.act_symbol AND c.predictor = s.predictor
)
SELECT act_symbol, date, series, target, close, value, abs(value - target) AS abs_error,
       avg(abs(value - target)) OVER (PARTITION BY act_symbol, series) AS mean_abs_error
FROM rows_
