-- Product of each split's factor and the factors of all later (or same-day) splits of its symbol.
SELECT act_symbol, ex_date, factor,
       product(factor) OVER (PARTITION BY act_symbol ORDER BY ex_date DESC
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_factor
FROM ({{split_factors}})
