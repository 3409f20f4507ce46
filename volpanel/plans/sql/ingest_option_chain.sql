-- Raw option quotes with their declared columns.
SELECT CAST(date AS DATE) AS date, act_symbol, CAST(expiration AS DATE) AS expiration, strike,
       call_put, bid, ask, vol, delta, gamma, theta, vega, rho
FROM option_chain
