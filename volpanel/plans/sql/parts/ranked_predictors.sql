-- Scorecard rows ranked per symbol by descending win rate, predictor order on ties.
SELECT act_symbol, predictor, win_rate,
       CAST(row_number() OVER (PARTITION BY act_symbol ORDER BY win_rate DESC, ordinal) AS INTEGER) AS rank
FROM ({{parts/scorecard}})
