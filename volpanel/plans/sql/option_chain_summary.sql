-- Per underlying and quote date: contracts, calls, puts, expirations, strike range, mean IV, crossed quotes.
WITH c AS (SELECT DISTINCT * FROM option_chain)
SELECT date, act_symbol,
       count(*) AS contracts,
       count(CASE WHEN lower(call_put) = 'call' THEN 1 END) AS calls,
       count(CASE WHEN lower(call_put) = 'put' THEN 1 END) AS puts,
       count(DISTINCT expiration) AS expirations,
       min(expiration) AS first_expiration,
       max(expiration) AS last_expiration,
       min(strike) AS min_strike,
       max(strike) AS max_strike,
       avg(vol) AS mean_iv,
       count(CASE WHEN bid > ask THEN 1 END) AS crossed_quotes
FROM c
GROUP BY date, act_symbol
