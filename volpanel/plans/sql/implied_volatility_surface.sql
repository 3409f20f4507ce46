-- Mean implied volatility by strike, with the latest positive close and the volatility at the strike nearest to it.
WITH q AS (
    SELECT date, act_symbol, expiration, strike, avg(vol) AS implied_vol
    FROM (SELECT DISTINCT * FROM option_chain)
    WHERE vol IS NOT NULL AND NOT isnan(vol) AND expiration >= date
    GROUP BY ALL
),
closes AS (SELECT DISTINCT act_symbol, date, close FROM daily_bars WHERE close > 0),
s AS (SELECT q.*, c.close AS spot FROM q ASOF LEFT JOIN closes c ON c.act_symbol = q.act_symbol AND q.date >= c.date)
SELECT date, act_symbol, expiration, strike, CAST(expiration - date AS INTEGER) AS days_to_expiry, spot,
       strike / spot AS moneyness, implied_vol,
       CASE WHEN spot IS NOT NULL THEN first_value(implied_vol) OVER (
           PARTITION BY date, act_symbol, expiration ORDER BY abs(strike - spot), strike) END AS atm_vol
FROM s
