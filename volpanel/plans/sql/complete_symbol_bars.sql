-- Distinct adjusted bars of symbols present on the panel's first and last date with no null value.
WITH d AS (SELECT DISTINCT * FROM ({{split_adjusted_bars}})),
bounds AS (SELECT min(date) AS d0, max(date) AS d1 FROM d),
kept AS (
    SELECT act_symbol
    FROM d
    GROUP BY act_symbol
    HAVING min(date) = (SELECT d0 FROM bounds) AND max(date) = (SELECT d1 FROM bounds)
       AND bool_and(open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
                    AND close IS NOT NULL AND volume IS NOT NULL)
)
SELECT d.* FROM d WHERE act_symbol IN (SELECT act_symbol FROM kept)
