-- Raw volatility observations with their declared columns.
SELECT CAST(date AS DATE) AS date, act_symbol,
       hv_current, hv_week_ago, hv_month_ago, hv_year_high, hv_year_high_date, hv_year_low, hv_year_low_date,
       iv_current, iv_week_ago, iv_month_ago, iv_year_high, iv_year_high_date, iv_year_low, iv_year_low_date
FROM volatility_history
