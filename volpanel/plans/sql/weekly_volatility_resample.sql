-- Weekly (Sunday-started) historical volatility with the largest observation gap in the week.
WITH obs AS (SELECT DISTINCT date, act_symbol, hv_current FROM volatility_history),
gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY act_symbol ORDER BY date) AS gap,
           CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start
    FROM obs
)
SELECT act_symbol, week_start, arg_max(hv_current, date) AS weekly_hv,
       CAST(max(gap) AS INTEGER) AS max_gap, count(*) AS observations
FROM gaps
GROUP BY act_symbol, week_start
