-- Covariance and correlation of each pair of symbols over the dates on which both have a finite return.
WITH r AS (SELECT act_symbol, date, log_returns AS x FROM ({{log_returns}}) WHERE isfinite(log_returns)),
s AS (SELECT DISTINCT act_symbol FROM ({{log_returns}})),
p AS (SELECT a.act_symbol AS act_symbol_1, b.act_symbol AS act_symbol_2 FROM s a JOIN s b ON a.act_symbol < b.act_symbol),
m AS (SELECT a.act_symbol AS act_symbol_1, b.act_symbol AS act_symbol_2, a.x AS x, b.x AS y
      FROM r a JOIN r b ON a.date = b.date AND a.act_symbol < b.act_symbol)
SELECT p.act_symbol_1, p.act_symbol_2, count(m.x) AS days, covar_samp(m.x, m.y) AS covariance,
       CASE WHEN min(m.x) < max(m.x) AND min(m.y) < max(m.y) THEN corr(m.x, m.y) END AS correlation
FROM p LEFT JOIN m ON m.act_symbol_1 = p.act_symbol_1 AND m.act_symbol_2 = p.act_symbol_2
GROUP BY ALL
