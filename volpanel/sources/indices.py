"""Market volatility index series.

Raw index history arrives as one row per (file, date) with the file's
upper-case name and month/day/year date text.  It becomes a long series of
(date, lower-case index name, value).  Series with open, high, low and close
use the close; single-value series carry their value in ``close`` already.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Series delivered with open, high, low and close columns; the rest carry one value.
OHLC_SERIES = ["VIX", "VIX9D", "VXAPL", "VXAZN", "VXEEM"]


def index_series_long(index_history: DataFrame) -> DataFrame:
    """Long index series: date, index_name (lower case, up to the first '_'), value.

    ``M/d/yyyy`` accepts zero-padded and unpadded dates; under ANSI mode an
    unparseable date fails the job.  Repeated dates stay repeated.
    """
    name = F.lower(F.substring_index(F.col("index_name"), "_", 1))
    return index_history.select(
        F.to_date(F.col("date_text"), "M/d/yyyy").alias("date"),
        name.alias("index_name"),
        F.col("close").cast("double").alias("value"))


# Positional columns of an index history file: the date, then up to four values.
_FILE_COLUMNS = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(5)])


def read_index_history_files(spark: SparkSession, folder: str,
                             pattern: str = "*_History.csv") -> DataFrame:
    """The index_history table from a folder of per-index CSV files, in one scan.

    Each file holds one series with a header row; the series name is the
    file name up to the first '_' (``VIX_History.csv`` gives VIX).  Files of
    the ``OHLC_SERIES`` carry DATE, OPEN, HIGH, LOW, CLOSE; every other file
    carries DATE and one value, which becomes ``close``.  Columns are taken
    by position, whatever the header says.  A file whose second column is
    empty on every row (fewer than two columns) is an error, checked with
    one small aggregate (index files do not grow with the panel).
    Columns: index_name, date_text, open, high, low, close.
    """
    raw = (spark.read.schema(_FILE_COLUMNS).option("header", True).option("mode", "PERMISSIVE")
           .csv(os.path.join(folder, pattern))
           .select("*", F.substring_index(F.col("_metadata.file_name"), "_", 1).alias("index_name")))
    missing = [r["index_name"] for r in
               raw.groupBy("index_name").agg(F.count("c1").alias("n")).where("n = 0").collect()]
    if missing:
        raise ValueError(f"index files with fewer than two columns: {sorted(missing)}")
    ohlc = F.upper(F.col("index_name")).isin(OHLC_SERIES)

    def value(c: str):
        return F.col(c).cast("double")

    return raw.select(
        "index_name",
        F.col("c0").alias("date_text"),
        F.when(ohlc, value("c1")).alias("open"),
        F.when(ohlc, value("c2")).alias("high"),
        F.when(ohlc, value("c3")).alias("low"),
        F.when(ohlc, value("c4")).otherwise(value("c1")).alias("close"))
