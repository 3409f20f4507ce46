"""Top-k per group that stays safe when one group is very large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    salts: int = DEFAULT_SALTS, rank_col: str = "rank",
                    collapse_copies: bool = False) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties broken by the order only).

    Two phases keep a hot group from landing in one task: each group is
    split into ``salts`` sub-groups by a hash of the whole row, each
    sub-group keeps its own first k rows, and the survivors (at most
    ``salts * k`` per group) are ranked again per group.  The result equals a
    plain per-group ``row_number() <= k`` whenever ``order`` is a total order.

    With ``collapse_copies`` exact repeated rows are removed first.  Copies
    share their salt, so one exchange by (group, salt) serves both the copy
    removal and the sub-group ranking; only the survivors move again.
    """
    cols = df.columns
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salts)))
    if collapse_copies:
        salted = salted.repartition(*group, "_salt").dropDuplicates()
    w_sub = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = (salted.withColumn("_r", F.row_number().over(w_sub))
                 .where(F.col("_r") <= k).drop("_r", "_salt"))
    w_group = Window.partitionBy(*group).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(w_group))
            .where(F.col(rank_col) <= k))
