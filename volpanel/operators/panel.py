"""Panel utilities: slices, seeded symbol samples, heads and tails, summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volpanel.operators.joins import BROADCAST_ROW_LIMIT


def slice_panel(df: DataFrame, symbols: Sequence[str] | None = None, start=None, end=None,
                closed: str = "both", date_col: str = "date") -> DataFrame:
    """Rows of the listed symbols (all when empty) with ``date`` between start and end.

    ``closed`` chooses the included endpoints: 'both', 'left', 'right' or
    'neither'.  The predicates are plain comparisons, so they reach the scan.
    """
    if closed not in ("both", "left", "right", "neither"):
        raise ValueError("closed must be 'both', 'left', 'right' or 'neither'")
    cond = F.lit(True)
    if symbols:
        cond = cond & F.col("act_symbol").isin(list(symbols))
    d = F.col(date_col)
    if start is not None:
        s = F.lit(start).cast("date")
        cond = cond & ((d >= s) if closed in ("both", "left") else (d > s))
    if end is not None:
        e = F.lit(end).cast("date")
        cond = cond & ((d <= e) if closed in ("both", "right") else (d < e))
    return df.where(cond)


def seeded_rank_key(seed: int, col: str = "act_symbol"):
    """A per-value pseudo-random key for samples: same seed and value, same key.

    The purpose is part of the hash, so a sample doesn't follow the order in
    which the same seed deals symbols into folds.
    """
    return F.xxhash64(F.lit("sample"), F.lit(int(seed)), F.col(col))


def sample_symbol_keys(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """``min(n, distinct symbols)`` distinct symbols chosen uniformly by a seeded hash.

    Ranking distinct symbols by a seeded hash picks every subset of size n
    with equal probability and is reproducible; Spark runs the ordered limit
    as a per-partition top-n and a merge.
    """
    return (df.select("act_symbol").distinct()
            .orderBy(seeded_rank_key(seed), F.col("act_symbol")).limit(int(n)))


def sample_symbols(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """All rows (repeats kept) of a seeded sample of ``n`` distinct symbols."""
    keys = sample_symbol_keys(df, n, seed)
    if n <= BROADCAST_ROW_LIMIT:
        # The sample has at most n rows, a bound known before running.
        keys = F.broadcast(keys)
    return df.join(keys, "act_symbol", "left_semi")


def head_tail(df: DataFrame, n: int = 5) -> DataFrame:
    """The first and last ``n`` rows of each symbol by date, labelled 'head'/'tail'.

    Columns: end, position (1-based rank), then the input columns.  Dates
    are unique per symbol, so the descending rank is the symbol's row count
    minus the ascending rank plus one: one exchange and one sort.
    """
    w_up = Window.partitionBy("act_symbol").orderBy(F.col("date").asc())
    ranked = df.select("*", F.row_number().over(w_up).alias("_up"),
                       F.count(F.lit(1)).over(Window.partitionBy("act_symbol")).alias("_n"))
    ranked = ranked.withColumn("_down", F.col("_n") - F.col("_up") + 1)
    ranked = ranked.where((F.col("_up") <= n) | (F.col("_down") <= n))
    head = ranked.where(F.col("_up") <= n).select(
        F.lit("head").alias("end"), F.col("_up").cast("int").alias("position"), *df.columns)
    tail = ranked.where(F.col("_down") <= n).select(
        F.lit("tail").alias("end"), F.col("_down").cast("int").alias("position"), *df.columns)
    return head.unionByName(tail)


def slice_rows(df: DataFrame, offset: int, n: int, position: str | None = None) -> DataFrame:
    """``n`` rows of each symbol by date, after its first ``offset`` ones.

    A negative offset counts from the symbol's last row, so (-3, 2) gives the
    third and second last.  Where the history ends earlier, there are fewer rows.
    ``position`` names a column for each row's place, which comes first: from 0
    for the first row, or from -1 backwards for the last if the offset is negative.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    order = F.col("date").asc() if offset >= 0 else F.col("date").desc()
    row = F.row_number().over(Window.partitionBy("act_symbol").orderBy(order))
    first, last = (offset + 1, offset + n) if offset >= 0 else (1 - offset - n, -offset)
    place = (F.col("_row") - 1 if offset >= 0 else -F.col("_row")).cast("int")
    return df.withColumn("_row", row).where(F.col("_row").between(first, last)).select(
        *([place.alias(position)] if position else []), *df.columns)


def panel_stats(df: DataFrame, stage: str) -> DataFrame:
    """One row: stage, first_date, last_date, trading_days, symbols, rows."""
    return df.agg(
        F.lit(stage).alias("stage"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("date").alias("trading_days"),
        F.countDistinct("act_symbol").alias("symbols"),
        F.count(F.lit(1)).alias("rows"))
