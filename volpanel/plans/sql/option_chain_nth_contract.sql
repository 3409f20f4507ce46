-- The eleventh distinct contract of each (quote date, underlying) chain.
WITH d AS (SELECT DISTINCT * FROM option_chain),
r AS (
    SELECT *, row_number() OVER (
        PARTITION BY date, act_symbol
        ORDER BY expiration, strike, call_put COLLATE "binary", bid NULLS FIRST, ask NULLS FIRST,
                 vol NULLS FIRST, delta NULLS FIRST, gamma NULLS FIRST, theta NULLS FIRST,
                 vega NULLS FIRST, rho NULLS FIRST) AS rn
    FROM d
)
SELECT date, act_symbol, expiration, strike, call_put, bid, ask, vol, delta, gamma, theta, vega, rho
FROM r WHERE rn = 11
