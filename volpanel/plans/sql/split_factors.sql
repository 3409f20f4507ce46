-- Effective price factor per distinct split record; no-op and undefined records removed.
SELECT act_symbol, ex_date, factor
FROM (
    SELECT act_symbol, ex_date,
           CASE WHEN to_factor = 0 OR for_factor = 0 THEN 1.0
                ELSE to_factor / for_factor END AS factor
    FROM (SELECT DISTINCT act_symbol, ex_date, to_factor, for_factor FROM stock_splits)
)
WHERE factor IS NOT NULL AND factor <> 1.0
