"""The latest facts about each security, side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days before the last bar that belong to its year.
YEAR_BEFORE = 364


def latest_prices(bars: DataFrame) -> DataFrame:
    """(act_symbol, last_date, close, year_high, year_low): the last bar with a close, and the range of the year up to it."""
    symbol = Window.partitionBy("act_symbol")
    last = F.max(F.when(F.col("close").isNotNull(), F.col("date"))).over(symbol)
    in_year = bars.withColumn("last_date", last).where(F.col("date").between(F.date_sub("last_date", YEAR_BEFORE), F.col("last_date")))
    return in_year.groupBy("act_symbol").agg(
        F.max("last_date").alias("last_date"), F.max(F.when(F.col("date") == F.col("last_date"), F.col("close"))).alias("close"),
        F.max("high").alias("year_high"), F.min("low").alias("year_low"))


def implied_volatility_rank(history: DataFrame) -> DataFrame:
    """(act_symbol, hv, iv, iv_rank) of the latest row that has the implied volatility and its year's range.

    The rank is the place in that range from 0 to 100, null if the range is a single value.
    """
    needed = ["iv_current", "iv_year_high", "iv_year_low"]
    whole = F.lit(True)
    for c in needed:
        whole = whole & F.col(c).isNotNull()
    row = history.where(whole).groupBy("act_symbol").agg(F.max_by(F.struct("hv_current", *needed), "date").alias("r"))
    spread = F.col("r.iv_year_high") - F.col("r.iv_year_low")
    rank = F.when(spread != 0, 100 * (F.col("r.iv_current") - F.col("r.iv_year_low")) / spread)
    return row.select("act_symbol", F.col("r.hv_current").alias("hv"), F.col("r.iv_current").alias("iv"), rank.alias("iv_rank"))


def security_overview(securities: DataFrame, bars: DataFrame, history: DataFrame, clusters: DataFrame,
                      forecasts: DataFrame) -> DataFrame:
    """One row per listed security that isn't a test issue; what it lacks is null.

    ``clusters`` has (act_symbol, cluster), ``forecasts`` (act_symbol, date, volatility_pred), of which the
    latest counts.
    """
    newest = forecasts.groupBy("act_symbol").agg(F.max(F.struct("date", "volatility_pred"))["volatility_pred"].alias("forecast"))
    name = F.regexp_replace("security_name", r"(?U)^\s+|\s+$", "")
    listed = securities.where("is_test_issue = 0").select("act_symbol", name.alias("security_name"), "listing_exchange")
    for facts in (latest_prices(bars), implied_volatility_rank(history), clusters.select("act_symbol", "cluster"), newest):
        listed = listed.join(facts, "act_symbol", "left")
    return listed.select("act_symbol", "security_name", "listing_exchange", "last_date", "close", "year_high", "year_low",
                         "hv", "iv", "iv_rank", "cluster", "forecast")
