"""Live tables kept current from the topics by streaming aggregations.

Every table here is a keyed streaming aggregation in update mode: Spark's state store
holds one row per key, each micro-batch emits the keys it changed, and the keyed-table
sink logs them idempotently by batch id. All aggregates are order-aware
(``min_by``/``max_by`` on a total order), so the table does not depend on how the
stream is batched, and state plus sink survive restarts on the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.times import ntz_to_instant, truncate_wall_clock, utc_wall_clock
from quotelake.operators.messages import BAR, TICK, classify
from quotelake.operators.ticks import TICK_ORDER
from quotelake.operators.upsert import BAR_KEY, BAR_VALUES, bar_rank

LATEST_QUOTE_KEY = ["symbol"]
DAILY_OHLCV_KEY = ["symbol", "date"]
DEDUPE_KEY = ["key", "value"]
REJECT_COUNT_KEY = ["topic", "hour", "status", "reason"]
HEAVY_KEY = ["symbol"]
ALERT_KEY = ["symbol", "date", "direction"]


def latest_quotes(ticks: DataFrame) -> DataFrame:
    """Per symbol the tick with the greatest (timestamp, partition, offset) so far."""
    order = F.struct(*[F.col(c) for c in TICK_ORDER])
    latest = ticks.groupBy("symbol").agg(
        F.max_by(F.struct("price", "volume", "timestamp", "partition", "offset"), order).alias("_t")
    )
    return latest.select("symbol", "_t.price", "_t.volume", "_t.timestamp", "_t.partition", "_t.offset")


def daily_ohlcv(ticks: DataFrame) -> DataFrame:
    """Per symbol and tick date: open/close in tick order, high, low, volume, ticks.

    Late ticks are kept; open and close follow tick time, not arrival.
    """
    order = F.struct(*[F.col(c) for c in TICK_ORDER])
    return ticks.groupBy("symbol", F.to_date("timestamp").alias("date")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
    )


def first_copies(feed: DataFrame) -> DataFrame:
    """Per distinct (key, value) message the first record in arrival order, and the
    number of copies seen."""
    arrival = F.struct("timestamp", "partition", "offset")
    first = feed.groupBy(*DEDUPE_KEY).agg(
        F.min_by(F.struct("topic", "partition", "offset"), arrival).alias("_f"),
        F.count(F.lit(1)).alias("copies"),
    )
    return first.select("key", "value", "_f.topic", "_f.partition", "_f.offset", "copies")


def bar_table(bars: DataFrame) -> DataFrame:
    """Keyed bar table: per (symbol, date) the latest record and the records merged."""
    keyed = bars.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    merged = keyed.groupBy(*BAR_KEY).agg(
        F.max_by(F.struct(*BAR_VALUES), bar_rank()).alias("_win"), F.count(F.lit(1)).alias("versions")
    )
    return merged.select(*BAR_KEY, *[F.col(f"_win.{v}").alias(v) for v in BAR_VALUES], "versions")


def reject_counts(ticks_feed: DataFrame, bars_feed: DataFrame) -> DataFrame:
    """Running record counts per topic, arrival hour (UTC), status and reason."""
    cols = ["topic", "timestamp", "status", "reason"]
    classified = classify(ticks_feed, TICK).select(*cols).unionByName(classify(bars_feed, BAR).select(*cols))
    hour = ntz_to_instant(truncate_wall_clock(utc_wall_clock(F.col("timestamp")), "hour"), "UTC")
    return classified.groupBy("topic", hour.alias("hour"), "status", "reason").agg(F.count(F.lit(1)).alias("records"))


def symbol_counts(ticks: DataFrame) -> DataFrame:
    """Running tick counts per normalised symbol."""
    return ticks.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("est_records"))


def price_alerts(ticks: DataFrame, limit: float = 3.0) -> DataFrame:
    """Per symbol, day and direction the tick that first arrived with a price ``limit``
    percent or more away from the previous session's close.

    The order of arrival decides, so neither a retried copy nor a late tick replaces an
    alert.
    """
    moved = F.when(F.col("percent_change") >= limit, "up").when(F.col("percent_change") <= -limit, "down")
    hits = ticks.where(F.col("price") > 0).withColumn("direction", moved).where(F.col("direction").isNotNull())
    shown = ["partition", "offset", "timestamp", "price", "percent_change"]
    first = hits.groupBy("symbol", F.to_date("timestamp").alias("date"), "direction").agg(
        F.min_by(F.struct(*shown), F.struct("broker_time", "partition", "offset")).alias("_f")
    )
    return first.select(*ALERT_KEY, *[f"_f.{c}" for c in shown])
