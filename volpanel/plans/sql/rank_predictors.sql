-- Each symbol's predictors and the model ordered by win rate.
SELECT act_symbol, predictor, win_rate, rank FROM ({{parts/ranked_predictors}})
