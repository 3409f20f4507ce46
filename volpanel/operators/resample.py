"""Irregular observation series: gaps and weekly resampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def week_start_sunday(date: Column) -> Column:
    """The Sunday on or before ``date`` (weeks run Sunday to Saturday)."""
    return F.date_sub(date, F.dayofweek(date) - 1)


def observation_gaps(obs: DataFrame) -> DataFrame:
    """Add ``gap``: calendar days since the symbol's previous observation (null for its first)."""
    w = Window.partitionBy("act_symbol").orderBy("date")
    return obs.withColumn("gap", F.datediff(F.col("date"), F.lag("date").over(w)))


def weekly_resample(obs: DataFrame, value: str = "hv_current") -> DataFrame:
    """One row per symbol and Sunday-started week with at least one observation.

    weekly_hv = ``value`` of the week's latest observation (null if that is
    null); max_gap = largest non-null gap in the week; observations = count.
    Input rows should be unique per (act_symbol, date).  The gap window and
    the weekly aggregate share the partitioning by symbol.
    """
    with_gaps = observation_gaps(obs)
    return (with_gaps.groupBy("act_symbol", week_start_sunday(F.col("date")).alias("week_start"))
            .agg(F.max_by(F.col(value), F.col("date")).alias("weekly_hv"),
                 F.max("gap").cast("int").alias("max_gap"),
                 F.count(F.lit(1)).alias("observations")))


def gapfree_weeks(obs: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per symbol and week from its first to its last observation, none left out.

    ``obs`` has hv_current and iv_current, ``bars`` close and volume, both by
    act_symbol and date; repeated rows count once.  observations and volume are
    those of the week itself, 0 if it has none.  close, hv and iv are each the
    latest non-null value up to the week's end, also from before the first
    observation.

    Both tables are stacked, so one exchange by symbol serves all steps.
    Columns: act_symbol, week_start, close, volume, hv, iv, observations.
    """
    rows = obs.select("act_symbol", "date", F.lit(True).alias("seen"), F.col("hv_current").alias("hv"),
                      F.col("iv_current").alias("iv")).unionByName(
        bars.select("act_symbol", "date", F.lit(False).alias("seen"), "close", "volume"), allowMissingColumns=True)

    def latest(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("date"))).alias(c)

    weekly = (rows.repartition("act_symbol").dropDuplicates()
              .groupBy("act_symbol", week_start_sunday(F.col("date")).alias("week"))
              .agg(latest("close"), latest("hv"), latest("iv"), F.sum("volume").alias("volume"), F.count_if("seen").alias("observations")))
    symbol = Window.partitionBy("act_symbol")
    in_order = symbol.orderBy("week")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    observed = F.when(F.col("observations") > 0, F.col("week"))
    carried = weekly.select(
        "act_symbol", "week", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("close", "hv", "iv")],
        "volume", "observations", F.min(observed).over(symbol).alias("first"), F.max(observed).over(symbol).alias("last"),
        F.lead("week").over(in_order).alias("next"))
    # Each week also stands for the empty ones up to the next.
    until = F.coalesce(F.date_sub("next", 7), F.col("week"))
    filled = carried.select("*", F.explode(F.sequence("week", until, F.expr("interval 7 days"))).alias("week_start"))
    own = F.col("week_start") == F.col("week")
    return filled.where(F.col("week_start").between(F.col("first"), F.col("last"))).select(
        "act_symbol", "week_start", "close", F.when(own, F.coalesce("volume", F.lit(0))).otherwise(0).cast("long").alias("volume"),
        "hv", "iv", F.when(own, F.col("observations")).otherwise(0).cast("long").alias("observations"))
