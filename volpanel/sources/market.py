"""Schema-checked readers for the market tables.

A table is read with its declared columns only, so the Parquet scan prunes
everything else.  A load whose file lacks a declared column, or stores one
with another type, fails before any data is read, naming the column.
Extra columns are ignored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volpanel.sources import schemas


class SchemaMismatchError(ValueError):
    """A source file does not carry a declared column with its declared type."""


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder`` (``<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def check_schema(df: DataFrame, expected: T.StructType, table: str) -> DataFrame:
    """Validate ``df`` against ``expected`` and project to its columns in order."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in expected.fields:
        if field.name not in actual:
            raise SchemaMismatchError(f"{table}: missing column '{field.name}'")
        if actual[field.name] != field.dataType:
            raise SchemaMismatchError(
                f"{table}: column '{field.name}' has type "
                f"{actual[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    return df.select(*[F.col(f.name) for f in expected.fields])


def read_table(spark: SparkSession, folder: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read market table ``name`` from ``folder`` with its declared schema."""
    expected = schemas.MARKET_TABLES[name]
    if fmt == "parquet":
        df = spark.read.parquet(table_path(folder, name))
    elif fmt == "csv":
        # Text sources carry no types: apply the declared schema, fail on bad rows.
        df = (spark.read.schema(expected).option("header", True).option("enforceSchema", False)
              .option("mode", "FAILFAST").option("dateFormat", "yyyy-MM-dd")
              .csv(os.path.join(folder, f"{name}.csv")))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return check_schema(df, expected, name)


def read_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_bars")


def read_stock_splits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_splits")


def read_dividends(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dividends")


def read_securities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "securities")


def read_option_chain(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "option_chain")


def read_volatility_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "volatility_history")


def read_index_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "index_history")


def corporate_actions(splits: DataFrame, dividends: DataFrame) -> DataFrame:
    """Stack split and dividend records into one event list.

    One row per input row of either table (repeats kept), tagged with
    ``event`` = 'split' or 'dividend'; fields that do not apply are null.
    """
    dbl = T.DoubleType()
    split_events = splits.select(
        F.lit("split").alias("event"), "act_symbol", "ex_date", "to_factor", "for_factor",
        F.lit(None).cast(dbl).alias("amount"))
    dividend_events = dividends.select(
        F.lit("dividend").alias("event"), "act_symbol", "ex_date",
        F.lit(None).cast(dbl).alias("to_factor"), F.lit(None).cast(dbl).alias("for_factor"),
        "amount")
    return split_events.unionByName(dividend_events)
