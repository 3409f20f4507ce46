-- Per (symbol, predictor): errors, correlation, valid days and strict wins of both sides.
SELECT act_symbol, predictor, any_value(ordinal) AS ordinal,
       sqrt(avg(pow(value - target, 2))) AS rmse,
       avg(abs(value - target)) AS mae,
       CASE WHEN stddev_pop(value) > 0 AND stddev_pop(target) > 0
            THEN covar_pop(value, target) / (stddev_pop(value) * stddev_pop(target)) END AS correlation,
       count(*) AS valid_days,
       any_value(factor) AS scale_factor,
       count_if(abs(value - target) < abs(model - target)) AS wins,
       count_if(abs(model - target) < abs(value - target)) AS model_wins
FROM ({{parts/scaled_long}})
GROUP BY act_symbol, predictor
