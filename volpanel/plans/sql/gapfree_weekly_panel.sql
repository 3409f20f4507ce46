-- Every week between a symbol's first and last observation, with the latest values up to its Saturday.
WITH v AS (SELECT DISTINCT * FROM volatility_history),
b AS (SELECT DISTINCT * FROM ({{split_adjusted_bars}})),
span AS (
    SELECT act_symbol, min(date) - CAST(dayofweek(min(date)) AS INTEGER) AS w0, max(date) - CAST(dayofweek(max(date)) AS INTEGER) AS w1
    FROM v GROUP BY act_symbol
),
weeks AS (SELECT act_symbol, CAST(unnest(generate_series(w0, w1, INTERVAL 7 DAY)) AS DATE) AS week_start FROM span),
obs AS (SELECT act_symbol, date - CAST(dayofweek(date) AS INTEGER) AS week_start, count(*) AS n FROM v GROUP BY ALL),
vols AS (SELECT act_symbol, date - CAST(dayofweek(date) AS INTEGER) AS week_start, sum(volume) AS n FROM b GROUP BY ALL),
hvs AS (SELECT act_symbol, date, hv_current FROM v WHERE hv_current IS NOT NULL),
ivs AS (SELECT act_symbol, date, iv_current FROM v WHERE iv_current IS NOT NULL),
closes AS (SELECT act_symbol, date, close FROM b WHERE close IS NOT NULL)
SELECT w.act_symbol, w.week_start, c.close, CAST(coalesce(vols.n, 0) AS BIGINT) AS volume, h.hv_current AS hv, i.iv_current AS iv,
       coalesce(obs.n, 0) AS observations
FROM weeks w
ASOF LEFT JOIN closes c ON c.act_symbol = w.act_symbol AND w.week_start + 6 >= c.date
ASOF LEFT JOIN hvs h ON h.act_symbol = w.act_symbol AND w.week_start + 6 >= h.date
ASOF LEFT JOIN ivs i ON i.act_symbol = w.act_symbol AND w.week_start + 6 >= i.date
LEFT JOIN obs ON obs.act_symbol = w.act_symbol AND obs.week_start = w.week_start
LEFT JOIN vols ON vols.act_symbol = w.act_symbol AND vols.week_start = w.week_start
