"""Joins of the panel: as-of matches, market indices and symbol filters.

Spark has no as-of join operator.  Both directions are written as a union of
the two sides tagged by origin, ordered by the join key within (symbol,
month) buckets, and a running ``last(..., ignorenulls)`` that carries the
nearest right row to every left row: a linear scan with no candidate pairs.
Left keys with nothing in their own month take the nearest match of an
earlier (later) month from a one-row-per-month table.  The scan runs on the
distinct left keys, so repeated left rows never pile up in one task; the
match is joined back on the full key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows a dimension table may have to be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for ``df`` only after checking that it holds at most ``max_rows`` rows.

    The check is a bounded count (``limit(max_rows + 1)``), so a large table
    is not counted in full; beyond the bound the planner picks the join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def asof_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
              by: str | None, payload: Sequence[str], direction: str = "backward",
              inclusive: bool = True) -> DataFrame:
    """Attach to each left row the nearest right row by key, within the same ``by`` group.

    ``backward``: the right row with the greatest key <= the left key
    (strictly < when ``inclusive`` is False); ``forward``: the smallest key >=
    the left key.  ``payload`` columns of ``right`` (and its key, as
    ``right_on``) are added, null when nothing matches.  Left rows are all
    kept, repeats included.  ``right`` should hold one row per (by, key).
    ``by`` may be None to match on the date key alone.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    keys = [by] if by else []
    matched = _asof_match_bucketed(left, right, left_on, right_on, keys, payload,
                                   direction, inclusive)
    return left.join(matched, keys + [left_on], "left")


def join_market_indices(panel: DataFrame, index_long: DataFrame,
                        names: Sequence[str] | None = None) -> DataFrame:
    """Add one DOUBLE column per index (ascending name order) holding its value on the bar's date.

    Left rows are never dropped and values are not carried forward.  A date
    repeated within one index multiplies the matching rows, one per
    combination.  With no index rows the panel is returned unchanged.

    The indices are a small, fixed-size table: they are widened by date on
    their own, and the wide table is broadcast after a bounded size check,
    so the panel is joined without a shuffle.
    """
    # One small aggregate gives the names and a size bound: without a
    # repeated date in any series, the wide table has at most one row per
    # date, so no more rows than the series hold together.
    stats = index_long.groupBy("index_name").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("date").alias("dates")).collect()
    if names is None:
        names = sorted(r["index_name"] for r in stats)
    if not names:
        return panel
    dates = index_long.select("date").distinct()
    wide = dates
    for name in names:
        series = index_long.where(F.col("index_name") == name).select(
            "date", F.col("value").alias(name))
        wide = wide.join(F.broadcast(series), "date", "left")
    repeats = any(r["rows"] != r["dates"] for r in stats)
    bound = sum(r["rows"] for r in stats)
    if repeats or bound > BROADCAST_ROW_LIMIT:
        wide = broadcast_if_bounded(wide)
    else:
        wide = F.broadcast(wide)
    return panel.join(wide, "date", "left").select(*panel.columns, *names)


def keep_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Rows of ``df`` whose act_symbol appears in ``symbols`` (a semi join)."""
    return df.join(symbols.select("act_symbol"), "act_symbol", "left_semi")


def _month(c: str):
    """The first day of the month of date column ``c`` (the keyless join's bucket)."""
    return F.trunc(F.col(c), "month")


def _asof_match_bucketed(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                         keys: Sequence[str], payload: Sequence[str], direction: str,
                         inclusive: bool) -> DataFrame:
    """The match of every distinct (keys, left key), scanned in monthly buckets.

    Dates are cut into (keys, month) buckets, so neither a symbol with a
    long, dense history nor a join without keys ends up in one task.  Inside
    a bucket the tagged union and running ``last`` find the nearest right
    row.  A left key with no match in its own bucket takes the nearest right
    row of the nearest earlier (backward) or later (forward) bucket of the
    same keys; those come from a table with one row per (keys, month), which
    is scanned per key in month order.
    """
    fields = [right_on] + list(payload)
    backward = direction == "backward"
    right_struct = F.struct(*[F.col(c) for c in fields])
    r_rows = right.select(*keys, _month(right_on).alias("_b"), F.col(right_on).alias("_k"),
                          right_struct.alias("_m"), F.lit(0 if inclusive else 1).alias("_side"))
    left_keys = left.select(*keys, F.col(left_on).alias("_k")).distinct()
    l_rows = left_keys.select(*keys, _month("_k").alias("_b"), "_k",
                              F.lit(None).cast(r_rows.schema["_m"].dataType).alias("_m"),
                              F.lit(1 if inclusive else 0).alias("_side"))
    order = ([F.col("_k").asc(), F.col("_side").asc()] if backward
             else [F.col("_k").desc(), F.col("_side").asc()])
    w = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    scanned = (r_rows.unionByName(l_rows)
               .withColumn("_best", F.last("_m", ignorenulls=True).over(w))
               .where(F.col("_m").isNull()).select(*keys, "_b", "_k", "_best"))
    # Per bucket, its last (backward) or first (forward) right row, then the
    # nearest one from strictly earlier (later) buckets of the same keys.
    edge = (F.max_by if backward else F.min_by)("_m", "_k")
    per_bucket = r_rows.groupBy(*keys, "_b").agg(edge.alias("_edge"))
    months = per_bucket.unionByName(
        left_keys.select(*keys, _month("_k").alias("_b"),
                         F.lit(None).cast(per_bucket.schema["_edge"].dataType).alias("_edge"))
    ).groupBy(*keys, "_b").agg(F.first("_edge", ignorenulls=True).alias("_edge"))
    carry_w = ((Window.partitionBy(*keys) if keys else Window)
               .orderBy(F.col("_b").asc() if backward else F.col("_b").desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = months.select(*keys, "_b",
                          F.last("_edge", ignorenulls=True).over(carry_w).alias("_carry"))
    # Without keys the carry table has one row per calendar month, a bound
    # small enough to broadcast; with keys it grows with them and the
    # planner (or adaptive execution) chooses the join.
    matched = (scanned.join(carry if keys else F.broadcast(carry), [*keys, "_b"], "left")
               .select(*keys, F.col("_k").alias(left_on),
                       F.coalesce("_best", "_carry").alias("_hit")))
    return matched.select(*keys, left_on, *[F.col("_hit").getField(c).alias(c) for c in fields])
