"""Exact quantiles of one column over a whole table, without a single-task buffer.

Spark's exact ``percentile`` aggregate merges every distinct value into one
buffer, which does not scale to a column with billions of values.  Here the
column is range-partitioned and sorted (a distributed sort), each row gets
its position from its partition's offset plus its index inside the
partition, and only the few rows at the positions a quantile needs are
brought back.  The sorted table is checkpointed so the two passes that
follow (partition sizes, then the picked rows) see the same order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """``df`` with a 0-based global position by ``order``, without a single-partition window.

    The rows are range-partitioned and sorted (a distributed sort); each
    partition's offset is the number of rows in the partitions before it
    (a table with one row per partition, broadcast back), and a row's
    position is that offset plus its index inside its partition.  The
    sorted rows are checkpointed so both passes see the same order.
    """
    from volpanel.session import checkpoint

    tagged = checkpoint(df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_id")))
    sizes = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    local = F.col("_id") - F.shiftleft(F.col("_p").cast("long"), ROW_BITS)
    return (tagged.join(F.broadcast(offsets), "_p")
            .withColumn(name, F.col("_off") + local).drop("_p", "_id", "_off"))


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float]) -> list[float | None]:
    """Linear-interpolation quantiles (position (N-1)*q) of the non-null, non-NaN values.

    Returns one value per ``q`` (None for an empty column).
    """
    from volpanel.session import checkpoint

    values = df.select(F.col(col).cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v"))
    tagged = checkpoint(values.orderBy("v").select(
        "v", F.spark_partition_id().alias("p"), F.monotonically_increasing_id().alias("id")))
    sizes = sorted((r["p"], r["c"]) for r in
                   tagged.groupBy("p").agg(F.count(F.lit(1)).alias("c")).collect())
    n = sum(c for _, c in sizes)
    if n == 0:
        return [None for _ in qs]
    offsets, start = {}, 0
    for p, c in sizes:
        offsets[p] = start
        start += c

    def locate(pos: int) -> tuple[int, int]:
        for p, c in sizes:
            if pos < offsets[p] + c:
                return p, (p << ROW_BITS) + (pos - offsets[p])
        raise IndexError(pos)

    wanted = {}
    for q in qs:
        pos = (n - 1) * q
        for k in {int(math.floor(pos)), int(math.ceil(pos))}:
            wanted[k] = locate(k)
    cond = F.lit(False)
    for p, ident in set(wanted.values()):
        cond = cond | ((F.col("p") == p) & (F.col("id") == ident))
    picked = {(r["p"], r["id"]): r["v"] for r in tagged.where(cond).collect()}
    out = []
    for q in qs:
        pos = (n - 1) * q
        lo, hi = int(math.floor(pos)), int(math.ceil(pos))
        v_lo, v_hi = picked[wanted[lo]], picked[wanted[hi]]
        out.append(v_lo + (v_hi - v_lo) * (pos - lo))
    return out
