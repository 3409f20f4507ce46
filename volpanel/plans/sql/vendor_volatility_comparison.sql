-- Vendor historical volatility beside the annualised 30-row Yang-Zhang volatility of the latest complete bar on or before each snapshot.
WITH yz AS ({{yang_zhang_volatility}}),
vol AS (SELECT DISTINCT date, act_symbol, hv_current, iv_current FROM volatility_history)
SELECT v.date, v.act_symbol, v.hv_current, v.iv_current, y.date AS bar_date,
       y.YZVol_30 * sqrt(252) AS yz_annualised,
       y.YZVol_30 * sqrt(252) - v.hv_current AS hv_difference
FROM vol v
ASOF LEFT JOIN (SELECT act_symbol, date, YZVol_30 FROM yz) y
    ON v.act_symbol = y.act_symbol AND v.date >= y.date
