"""Declared schemas of the market tables.

Stored decimals are read as DOUBLE: every computation downstream is
floating point, and DECIMAL arithmetic would round differently.
"""

from __future__ import annotations

from pyspark.sql import types as T

DAILY_BARS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("act_symbol", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

STOCK_SPLITS = T.StructType([
    T.StructField("act_symbol", T.StringType()),
    T.StructField("ex_date", T.DateType()),
    T.StructField("to_factor", T.DoubleType()),
    T.StructField("for_factor", T.DoubleType()),
])

DIVIDENDS = T.StructType([
    T.StructField("act_symbol", T.StringType()),
    T.StructField("ex_date", T.DateType()),
    T.StructField("amount", T.DoubleType()),
])

SECURITIES = T.StructType([
    T.StructField("act_symbol", T.StringType()),
    T.StructField("security_name", T.StringType()),
    T.StructField("listing_exchange", T.StringType()),
    T.StructField("market_category", T.StringType()),
    T.StructField("is_etf", T.ByteType()),
    T.StructField("round_lot_size", T.IntegerType()),
    T.StructField("is_test_issue", T.ByteType()),
    T.StructField("financial_status", T.StringType()),
    T.StructField("cqs_symbol", T.StringType()),
    T.StructField("nasdaq_symbol", T.StringType()),
    T.StructField("is_next_shares", T.ByteType()),
    T.StructField("last_seen", T.DateType()),
])

OPTION_CHAIN = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("act_symbol", T.StringType()),
    T.StructField("expiration", T.DateType()),
    T.StructField("strike", T.DoubleType()),
    T.StructField("call_put", T.StringType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("vol", T.DoubleType()),
    T.StructField("delta", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("theta", T.DoubleType()),
    T.StructField("vega", T.DoubleType()),
    T.StructField("rho", T.DoubleType()),
])


def _volatility_fields(prefix: str) -> list[T.StructField]:
    return [
        T.StructField(f"{prefix}_current", T.DoubleType()),
        T.StructField(f"{prefix}_week_ago", T.DoubleType()),
        T.StructField(f"{prefix}_month_ago", T.DoubleType()),
        T.StructField(f"{prefix}_year_high", T.DoubleType()),
        T.StructField(f"{prefix}_year_high_date", T.DateType()),
        T.StructField(f"{prefix}_year_low", T.DoubleType()),
        T.StructField(f"{prefix}_year_low_date", T.DateType()),
    ]


VOLATILITY_HISTORY = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("act_symbol", T.StringType())]
    + _volatility_fields("hv") + _volatility_fields("iv")
)

INDEX_HISTORY = T.StructType([
    T.StructField("index_name", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
])

MARKET_TABLES = {
    "daily_bars": DAILY_BARS,
    "stock_splits": STOCK_SPLITS,
    "dividends": DIVIDENDS,
    "securities": SECURITIES,
    "option_chain": OPTION_CHAIN,
    "volatility_history": VOLATILITY_HISTORY,
    "index_history": INDEX_HISTORY,
}

# The six tables copied by the market-table export, in export order.
EXPORTED_TABLES = ["daily_bars", "stock_splits", "dividends", "securities",
                   "option_chain", "volatility_history"]
