-- Rows of the model-ready feature table with the columns the evaluation reads.
SELECT act_symbol, date, close, YZVol_10, YZVol_30, YZVol_90,
       ParkinsonVol_10, ParkinsonVol_30, ParkinsonVol_90, YZVol_30_future,
       gvz, ovx, vix, vix9d, vvix, vxapl, vxazn, vxeem
FROM ({{market_feature_table}})
