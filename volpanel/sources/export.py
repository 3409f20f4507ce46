"""Copy the source market tables to another folder, one dataset per table.

Each table is read with its declared schema and written whole, repeated
rows included, replacing any earlier copy.  A table that fails to read or
write is reported and the others still run.  The status table has one row
per table: table_name, row_count (rows written, counted from the written
files; null when failed) and status ('ok' or 'failed').
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from volpanel.sources.market import read_table
from volpanel.sources.schemas import EXPORTED_TABLES

log = logging.getLogger(__name__)


def export_tables(spark: SparkSession, folder: str, destination: str,
                  tables=tuple(EXPORTED_TABLES), fmt: str = "parquet") -> DataFrame:
    """Write each table of ``folder`` to ``destination/<table>``; one status row per table."""
    status = []
    for name in tables:
        target = destination.rstrip("/") + "/" + name
        try:
            read_table(spark, folder, name).write.mode("overwrite").format(fmt).save(target)
            written = spark.read.format(fmt).load(target).count()
            status.append((name.lower(), int(written), "ok"))
        except Exception as exc:
            log.warning("export of %s failed: %s", name, exc)
            status.append((name.lower(), None, "failed"))
    return spark.createDataFrame(status, "table_name string, row_count long, status string")
