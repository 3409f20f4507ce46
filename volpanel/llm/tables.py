"""Reading the documents table and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import sys
import types
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volpanel.session import ensure_checkpoint_dir

#: ``monotonically_increasing_id`` holds the partition's number above this bit.
PARTITION_SHIFT = 33


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Like a checkpoint it cuts the lineage and survives lost executors, but it
    is compressed and later reads can skip columns and row groups.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def partition_offsets(rows: DataFrame, position: str, amount: Column) -> DataFrame:
    """(part, offset): the sum of ``amount`` over the partitions before each one.

    ``position`` comes from ``monotonically_increasing_id``.  One row per
    partition, so the single-partition running sum stays tiny.
    """
    from pyspark.sql import Window

    part = F.shiftright(position, PARTITION_SHIFT).alias("part")
    sums = rows.groupBy(part).agg(F.sum(amount).alias("amount"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select("part", F.coalesce(F.sum("amount").over(before), F.lit(0)).alias("offset"))


def worker_state(name: str) -> types.SimpleNamespace:
    """A namespace that lives as long as the Python worker, across its tasks."""
    return sys.modules.setdefault(f"_volpanel_{name}", types.SimpleNamespace())
