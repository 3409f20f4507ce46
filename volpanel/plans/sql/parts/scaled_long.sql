-- Each predictor rescaled to the symbol's target level, one row per finite value.
WITH e AS ({{parts/evaluation_rows}}),
tm AS (SELECT act_symbol, avg(target) AS tmean FROM e GROUP BY act_symbol),
long AS (
    SELECT act_symbol, date, target, model, close, 'gvz' AS predictor, 0 AS ordinal, gvz AS raw, true AS is_index, gvz / 100.0 AS x FROM e
    UNION ALL
    SELECT act_symbol, date, target, model, close, 'ovx' AS predictor, 1 AS ordinal, ovx AS raw, true AS is_index, ovx / 100.0 AS x FROM e
    UNION ALL
    SELECT act_symbol, date, target, model, close, 'vix' AS predictor, 2 AS ordinal, vix AS raw, true AS is_index, vix / 100.0 AS x FROM e
    UNION ALL
    SELECT act_symbol, date, target, model, close, 'vix9d' AS predictor, 3 AS ordinal, vix9d AS raw, true AS is_index, vix9d / 100.0 AS x FROM e
    UNION ALL
    SELECT act_symbol, date, target, model, close, 'vvix' AS predictor, 4 AS ordinal, vvix AS raw, true AS is_index, vvix / 100.0 AS x FROM e
    UNION ALL
    SELECT act_symbol, date, target, model, close, 'vxapl' AS predictor, 5 AS ordinal, vxapl AS raw, true AS is_index, vxapl / 100.0 AS x FROM e
    UNION ALL
    SELECT act_symbol, date, target, model, close, 'vxazn' AS predictor, 6 AS ordinal, vxazn AS raw, true AS is_index, vxazn / 100.0 AS x FROM e
    UNION ALL
    SELECT act_symbol, date, target, model, close, 'vxeem' AS predictor, 7 AS ordinal, vxeem AS raw, true AS is_index, vxeem / 100.0 AS x FROM e
    UNION ALL
    SELECT act_symbol, date, target, model, close, 'YZVol_10' AS predictor, 8 AS ordinal, YZVol_10 AS raw, false AS is_index, YZVol_10 AS x FROM e
    UNION ALL
    SELECT act_symbol, date, target, model, close, 'YZVol_30' AS predictor, 9 AS ordinal, YZVol_30 AS raw, false AS is_index, YZVol_30 AS x FROM e
    UNION ALL
    SELECT act_symbol, date, target, model, close, 'YZVol_90' AS predictor, 10 AS ordinal, YZVol_90 AS raw, false AS is_index, YZVol_90 AS x FROM e
    UNION ALL
    SELECT act_symbol, date, target, model, close, 'ParkinsonVol_10' AS predictor, 11 AS ordinal, ParkinsonVol_10 AS raw, false AS is_index, ParkinsonVol_10 AS x FROM e
    UNION ALL
    SELECT act_symbol, date, target, model, close, 'ParkinsonVol_30' AS predictor, 12 AS ordinal, ParkinsonVol_30 AS raw, false AS is_index, ParkinsonVol_30 AS x FROM e
    UNION ALL
    SELECT act_symbol, date, target, model, close, 'ParkinsonVol_90' AS predictor, 13 AS ordinal, ParkinsonVol_90 AS raw, false AS is_index, ParkinsonVol_90 AS x FROM e
),
valid AS (SELECT * FROM long WHERE raw IS NOT NULL AND NOT isnan(raw) AND NOT isinf(raw)),
stats AS (
    SELECT act_symbol, predictor, any_value(is_index) AS is_index, count(*) AS n, avg(x) AS pmean
    FROM valid GROUP BY act_symbol, predictor
),
factors AS (
    SELECT stats.act_symbol, predictor, n,
           CASE WHEN (is_index AND pmean > 0) OR (NOT is_index AND abs(pmean) > 0.0001)
                THEN tm.tmean / pmean ELSE 1.0 END AS factor
    FROM stats JOIN tm ON tm.act_symbol = stats.act_symbol
)
SELECT v.act_symbol, v.predictor, v.date, v.x * f.factor AS value, v.target, v.model, f.factor,
       v.close, v.ordinal
FROM valid v JOIN factors f ON f.act_symbol = v.act_symbol AND f.predictor = v.predictor
WHERE f.n >= 10
