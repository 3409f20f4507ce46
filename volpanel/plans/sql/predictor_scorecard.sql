-- Per symbol and predictor (and the model): errors, correlation, valid days and win rate.
SELECT act_symbol, predictor, rmse, mae, correlation, valid_days, scale_factor, wins, win_rate
FROM ({{parts/scorecard}})
