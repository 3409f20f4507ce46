-- The complete bar panel with each market index's value on the bar's date.
WITH b AS ({{complete_symbol_bars}}),
s AS ({{index_series_long}})
SELECT b.date, b.act_symbol, b.open, b.high, b.low, b.close, b.volume,
       gvz_s.value AS gvz, ovx_s.value AS ovx, vix_s.value AS vix, vix9d_s.value AS vix9d, vvix_s.value AS vvix, vxapl_s.value AS vxapl, vxazn_s.value AS vxazn, vxeem_s.value AS vxeem
FROM b
LEFT JOIN (SELECT date, value FROM s WHERE index_name = 'gvz') AS gvz_s ON gvz_s.date = b.date
LEFT JOIN (SELECT date, value FROM s WHERE index_name = 'ovx') AS ovx_s ON ovx_s.date = b.date
LEFT JOIN (SELECT date, value FROM s WHERE index_name = 'vix') AS vix_s ON vix_s.date = b.date
LEFT JOIN (SELECT date, value FROM s WHERE index_name = 'vix9d') AS vix9d_s ON vix9d_s.date = b.date
LEFT JOIN (SELECT date, value FROM s WHERE index_name = 'vvix') AS vvix_s ON vvix_s.date = b.date
LEFT JOIN (SELECT date, value FROM s WHERE index_name = 'vxapl') AS vxapl_s ON vxapl_s.date = b.date
LEFT JOIN (SELECT date, value FROM s WHERE index_name = 'vxazn') AS vxazn_s ON vxazn_s.date = b.date
LEFT JOIN (SELECT date, value FROM s WHERE index_name = 'vxeem') AS vxeem_s ON vxeem_s.date = b.date
