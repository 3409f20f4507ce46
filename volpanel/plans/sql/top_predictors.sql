-- Per symbol: vix when scored plus the two best-ranked other predictors.
WITH r AS (SELECT * FROM ({{parts/ranked_predictors}}) WHERE predictor <> 'model'),
others AS (
    SELECT *, row_number() OVER (PARTITION BY act_symbol ORDER BY rank) AS pos
    FROM r WHERE predictor <> 'vix'
)
SELECT act_symbol, predictor, rank FROM r WHERE predictor = 'vix'
UNION ALL
SELECT act_symbol, predictor, rank FROM others WHERE pos <= 2
