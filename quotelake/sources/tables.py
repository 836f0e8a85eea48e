"""Stored tables, read with fixed schemas from a root folder of Parquet tables.

A table ``name`` lives at ``{root}/{name}.parquet`` (one file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas as S

_SCHEMAS = {
    "watchlist": S.WATCHLIST,
    "vendor_history": S.VENDOR_HISTORY,
    "bar_feed": S.MESSAGE,
    "tick_feed": S.MESSAGE,
    "landed_bars": S.LANDED_BARS,
    "quote_responses": S.QUOTE_RESPONSES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over the cluster when it has fewer input splits than cores.

    A table stored as one file with one row group scans as a single task, which would
    leave every later narrow step (JSON parsing above all) on one core. Scans with
    enough splits, the normal case for large tables, are returned as they are, so no
    shuffle is added where the scan already runs in parallel.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema; never inferred.

    Filters and projections applied to the result reach the Parquet reader; call
    ``spread`` after them, never before, so the pushdown is kept.
    """
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(root, name))


def scan_history(spark: SparkSession, root: str) -> DataFrame:
    """Vendor daily history of all symbols, exactly as stored, without the
    dividend and split columns. Repeats and revisions are all kept."""
    return spread(read_table(spark, root, "vendor_history").select(*S.VENDOR_COLUMNS))
