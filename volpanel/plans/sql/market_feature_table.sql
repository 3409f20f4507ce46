-- The model-ready feature table: complete bars with every core indicator and one
-- column per market index, keeping only rows without a null (NaN and inf stay).
WITH f AS (
    SELECT j.act_symbol, j.date, j.open, j.high, j.low, j.close, j.volume, t0.log_returns, t1.OBV, t2.vol_macd_line, t2.vol_signal_line, t2.vol_macd_hist, t2.vol_12, t2.vol_26, t3.SMA_10, t3.EMA_10, t4.STD_10, t3.SMA_EMA_ratio_10, t5.RSI_10, t6.ATR_10, t7.CMF_10, t8.CCI_10, t9.DonchianRange_10, t1.OBV_change_10, t10.VWAP_10, t10.VWAP_deviation_10, t11.Skewness_10, t11.Kurtosis_10, t12.QuantileSpread_10_Extreme, t12.QuantileSpread_10_IQR, t13.YZVol_10, t13.YZVol_10_future, t14.ParkinsonVol_10, t3.SMA_30, t3.EMA_30, t4.STD_30, t3.SMA_EMA_ratio_30, t5.RSI_30, t6.ATR_30, t7.CMF_30, t8.CCI_30, t9.DonchianRange_30, t1.OBV_change_30, t10.VWAP_30, t10.VWAP_deviation_30, t11.Skewness_30, t11.Kurtosis_30, t12.QuantileSpread_30_Extreme, t12.QuantileSpread_30_IQR, t13.YZVol_30, t13.YZVol_30_future, t14.ParkinsonVol_30, t3.SMA_90, t3.EMA_90, t4.STD_90, t3.SMA_EMA_ratio_90, t5.RSI_90, t6.ATR_90, t7.CMF_90, t8.CCI_90, t9.DonchianRange_90, t1.OBV_change_90, t10.VWAP_90, t10.VWAP_deviation_90, t11.Skewness_90, t11.Kurtosis_90, t12.QuantileSpread_90_Extreme, t12.QuantileSpread_90_IQR, t13.YZVol_90, t13.YZVol_90_future, t14.ParkinsonVol_90, j.gvz, j.ovx, j.vix, j.vix9d, j.vvix, j.vxapl, j.vxazn, j.vxeem
    FROM ({{join_market_indices}}) AS j
JOIN ({{log_returns}}) AS t0 ON t0.act_symbol = j.act_symbol AND t0.date = j.date
JOIN ({{on_balance_volume}}) AS t1 ON t1.act_symbol = j.act_symbol AND t1.date = j.date
JOIN ({{volatility_macd}}) AS t2 ON t2.act_symbol = j.act_symbol AND t2.date = j.date
JOIN ({{moving_averages}}) AS t3 ON t3.act_symbol = j.act_symbol AND t3.date = j.date
JOIN ({{rolling_price_std}}) AS t4 ON t4.act_symbol = j.act_symbol AND t4.date = j.date
JOIN ({{rsi_simple}}) AS t5 ON t5.act_symbol = j.act_symbol AND t5.date = j.date
JOIN ({{average_true_range}}) AS t6 ON t6.act_symbol = j.act_symbol AND t6.date = j.date
JOIN ({{chaikin_money_flow}}) AS t7 ON t7.act_symbol = j.act_symbol AND t7.date = j.date
JOIN ({{commodity_channel_index}}) AS t8 ON t8.act_symbol = j.act_symbol AND t8.date = j.date
JOIN ({{donchian_range}}) AS t9 ON t9.act_symbol = j.act_symbol AND t9.date = j.date
JOIN ({{rolling_vwap}}) AS t10 ON t10.act_symbol = j.act_symbol AND t10.date = j.date
JOIN ({{rolling_return_moments}}) AS t11 ON t11.act_symbol = j.act_symbol AND t11.date = j.date
JOIN ({{return_quantile_spreads}}) AS t12 ON t12.act_symbol = j.act_symbol AND t12.date = j.date
JOIN ({{yang_zhang_volatility}}) AS t13 ON t13.act_symbol = j.act_symbol AND t13.date = j.date
JOIN ({{parkinson_volatility}}) AS t14 ON t14.act_symbol = j.act_symbol AND t14.date = j.date
)
SELECT * FROM f
WHERE act_symbol IS NOT NULL AND date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL AND log_returns IS NOT NULL AND OBV IS NOT NULL AND vol_macd_line IS NOT NULL AND vol_signal_line IS NOT NULL AND vol_macd_hist IS NOT NULL AND vol_12 IS NOT NULL AND vol_26 IS NOT NULL AND SMA_10 IS NOT NULL AND EMA_10 IS NOT NULL AND STD_10 IS NOT NULL AND SMA_EMA_ratio_10 IS NOT NULL AND RSI_10 IS NOT NULL AND ATR_10 IS NOT NULL AND CMF_10 IS NOT NULL AND CCI_10 IS NOT NULL AND DonchianRange_10 IS NOT NULL AND OBV_change_10 IS NOT NULL AND VWAP_10 IS NOT NULL AND VWAP_deviation_10 IS NOT NULL AND Skewness_10 IS NOT NULL AND Kurtosis_10 IS NOT NULL AND QuantileSpread_10_Extreme IS NOT NULL AND QuantileSpread_10_IQR IS NOT NULL AND YZVol_10 IS NOT NULL AND YZVol_10_future IS NOT NULL AND ParkinsonVol_10 IS NOT NULL AND SMA_30 IS NOT NULL AND EMA_30 IS NOT NULL AND STD_30 IS NOT NULL AND SMA_EMA_ratio_30 IS NOT NULL AND RSI_30 IS NOT NULL AND ATR_30 IS NOT NULL AND CMF_30 IS NOT NULL AND CCI_30 IS NOT NULL AND DonchianRange_30 IS NOT NULL AND OBV_change_30 IS NOT NULL AND VWAP_30 IS NOT NULL AND VWAP_deviation_30 IS NOT NULL AND Skewness_30 IS NOT NULL AND Kurtosis_30 IS NOT NULL AND QuantileSpread_30_Extreme IS NOT NULL AND QuantileSpread_30_IQR IS NOT NULL AND YZVol_30 IS NOT NULL AND YZVol_30_future IS NOT NULL AND ParkinsonVol_30 IS NOT NULL AND SMA_90 IS NOT NULL AND EMA_90 IS NOT NULL AND STD_90 IS NOT NULL AND SMA_EMA_ratio_90 IS NOT NULL AND RSI_90 IS NOT NULL AND ATR_90 IS NOT NULL AND CMF_90 IS NOT NULL AND CCI_90 IS NOT NULL AND DonchianRange_90 IS NOT NULL AND OBV_change_90 IS NOT NULL AND VWAP_90 IS NOT NULL AND VWAP_deviation_90 IS NOT NULL AND Skewness_90 IS NOT NULL AND Kurtosis_90 IS NOT NULL AND QuantileSpread_90_Extreme IS NOT NULL AND QuantileSpread_90_IQR IS NOT NULL AND YZVol_90 IS NOT NULL AND YZVol_90_future IS NOT NULL AND ParkinsonVol_90 IS NOT NULL AND gvz IS NOT NULL AND ovx IS NOT NULL AND vix IS NOT NULL AND vix9d IS NOT NULL AND vvix IS NOT NULL AND vxapl IS NOT NULL AND vxazn IS NOT NULL AND vxeem IS NOT NULL
