-- Each volatility observation with the latest distinct bar of its symbol on or before its date.
WITH bars AS (SELECT DISTINCT act_symbol, date AS bar_date, close, volume FROM daily_bars)
SELECT v.date, v.act_symbol, v.hv_current, v.iv_current, b.bar_date, b.close, b.volume
FROM volatility_history v
ASOF LEFT JOIN bars b ON v.act_symbol = b.act_symbol AND v.date >= b.bar_date
