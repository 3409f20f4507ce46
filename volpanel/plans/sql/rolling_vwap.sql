-- Rolling volume-weighted typical price and the close's deviation from it.
WITH b AS ({{complete_symbol_bars}}),
l1 AS (
    SELECT *,
           lag(close) OVER w AS pc,
           lag(open) OVER w AS po,
           (high + low + close) / 3 AS tp
    FROM b
    WINDOW w AS (PARTITION BY act_symbol ORDER BY date)
),
l1b AS (SELECT *, ln(close / pc) AS r FROM l1),
l2 AS (SELECT *, tp * volume AS tpv, CAST(volume AS DOUBLE) AS vol_d FROM l1b)
SELECT act_symbol, date,
       (CASE WHEN count(tpv) OVER w10 = 10 THEN sum(tpv) OVER w10 END) / (CASE WHEN count(vol_d) OVER w10 = 10 THEN sum(vol_d) OVER w10 END) AS VWAP_10,
       close - (CASE WHEN count(tpv) OVER w10 = 10 THEN sum(tpv) OVER w10 END) / (CASE WHEN count(vol_d) OVER w10 = 10 THEN sum(vol_d) OVER w10 END) AS VWAP_deviation_10,
       (CASE WHEN count(tpv) OVER w30 = 30 THEN sum(tpv) OVER w30 END) / (CASE WHEN count(vol_d) OVER w30 = 30 THEN sum(vol_d) OVER w30 END) AS VWAP_30,
       close - (CASE WHEN count(tpv) OVER w30 = 30 THEN sum(tpv) OVER w30 END) / (CASE WHEN count(vol_d) OVER w30 = 30 THEN sum(vol_d) OVER w30 END) AS VWAP_deviation_30,
       (CASE WHEN count(tpv) OVER w90 = 90 THEN sum(tpv) OVER w90 END) / (CASE WHEN count(vol_d) OVER w90 = 90 THEN sum(vol_d) OVER w90 END) AS VWAP_90,
       close - (CASE WHEN count(tpv) OVER w90 = 90 THEN sum(tpv) OVER w90 END) / (CASE WHEN count(vol_d) OVER w90 = 90 THEN sum(vol_d) OVER w90 END) AS VWAP_deviation_90
FROM l2
WINDOW w AS (PARTITION BY act_symbol ORDER BY date),
       w10 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       w90 AS (PARTITION BY act_symbol ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
