-- Scorecard rows with the predictor order (the model last).
WITH pp AS ({{parts/predictor_stats}}),
e AS ({{parts/evaluation_rows}}),
mw AS ({{model_win_rate}}),
model_rows AS (
    SELECT act_symbol, sqrt(avg(pow(model - target, 2))) AS rmse, avg(abs(model - target)) AS mae,
           CASE WHEN stddev_pop(model) > 0 AND stddev_pop(target) > 0
                THEN covar_pop(model, target) / (stddev_pop(model) * stddev_pop(target)) END AS correlation,
           count(*) AS valid_days
    FROM e GROUP BY act_symbol
)
SELECT act_symbol, predictor, rmse, mae, correlation, valid_days, scale_factor, wins,
       100.0 * wins / valid_days AS win_rate, ordinal
FROM pp
UNION ALL
SELECT m.act_symbol, 'model', m.rmse, m.mae, m.correlation, m.valid_days, 1.0, mw.wins, mw.win_rate, 14
FROM model_rows m JOIN mw ON mw.act_symbol = m.act_symbol
