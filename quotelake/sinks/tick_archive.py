"""The tick archive: clean ticks by trading day, added to one landing day at a time.

A tick's folder is its own trading day, then the day it landed, so a late tick joins the day
it belongs to and a run replaces only what it wrote itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.times import utc_wall_clock
from quotelake.operators.ticks import valid_ticks
from quotelake.session import exists

ARCHIVED_TICK = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("change", T.DoubleType()),
        T.StructField("percent_change", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)
# The message's digest finds later copies of it.
STORED_TICK = T.StructType([*ARCHIVED_TICK.fields, T.StructField("message", T.BinaryType()), T.StructField("landed_on", T.DateType())])


def archive_rows(feed: DataFrame) -> DataFrame:
    """The valid ticks of tick messages in the archive's stored shape, copies included."""
    message = F.unhex(F.md5(F.concat(F.coalesce(F.md5("key"), F.lit("")), F.md5("value"))))
    ticks = valid_ticks(feed.withColumn("message", message), "message").withColumnsRenamed({"broker_time": "landed_at"})
    days = {"date": F.to_date("timestamp"), "landed_on": F.to_date(utc_wall_clock(F.col("landed_at")))}
    return ticks.withColumns(days).select(STORED_TICK.names)


def archive_ticks(rows: DataFrame, archive: str, trading_days: list[dt.date]) -> None:
    """Add ``archive_rows`` of one or more landing days to the archive.

    Of equal messages only the first to land is kept. A copy has the time of its original, so
    only the run's own ``trading_days`` are searched for one, and other days are neither read
    nor written. Landing days come in order; any of them may be run again, as after a failure.
    """
    spark = rows.sparkSession
    arrival = F.struct("landed_at", "partition", "offset", "topic")
    rest = F.struct(*[c for c in STORED_TICK.names if c not in ("date", "message")])
    first = rows.groupBy("date", "message").agg(F.min_by(rest, arrival).alias("tick")).select("date", "message", "tick.*")
    days = [day for day in (f"{archive}/date={d}" for d in trading_days) if exists(spark, day)]
    if days:
        known = spark.read.schema(STORED_TICK).option("basePath", archive).parquet(*days)
        known = known.select("date", "message", F.col("landed_on").alias("known_on"))
        earlier = (first["date"] == known["date"]) & (first["message"] == known["message"]) & (F.col("known_on") < F.col("landed_on"))
        first = first.join(known, earlier, "left_anti")
    (
        first.select(STORED_TICK.names)
        # One file for a small day; a large one is split by size.
        .hint("rebalance", F.col("date"), F.col("landed_on"))
        .sortWithinPartitions("date", "landed_on", "symbol", "timestamp")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date", "landed_on")
        .parquet(archive)
    )


def create_tick_archive(spark: SparkSession, archive: str) -> None:
    """An archive without ticks at a new path."""
    spark.createDataFrame([], STORED_TICK).write.partitionBy("date", "landed_on").parquet(archive)


def read_tick_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived ticks; a filter on ``date`` reads only those trading days."""
    return spark.read.schema(STORED_TICK).parquet(archive).select(ARCHIVED_TICK.names)
