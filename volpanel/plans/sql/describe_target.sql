-- Summary statistics of the target over all feature rows and over the usable ones.
WITH f AS (SELECT YZVol_30_future AS t FROM ({{parts/feature_rows}})),
c AS (SELECT target AS t FROM ({{clean_target}})),
both_ AS (SELECT 'raw' AS stage, t FROM f UNION ALL SELECT 'clean', t FROM c),
x AS (SELECT stage, t, CASE WHEN NOT isnan(t) THEN t END AS v FROM both_)
SELECT stage, count(t) AS count, count(*) - count(t) AS null_count, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM x GROUP BY stage
