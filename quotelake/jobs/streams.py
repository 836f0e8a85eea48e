"""Stream jobs over the stored topics.

Each job consumes a stored topic table as a stream (the file stand-in for the broker)
from the earliest offset with ``availableNow``, so it stops when caught up, in a fresh
folder under the session's checkpoint root, and returns its result read back from
the sink. The same functions run unchanged on a Kafka ``Topic``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.text import normalize_symbol
from quotelake.operators import messages as MSG
from quotelake.operators.ticks import valid_ticks
from quotelake.session import run_folder
from quotelake.sinks.keyed_table import read_keyed_table, upsert_writer
from quotelake.sinks.lake import read_landed_bars, read_landed_ticks
from quotelake.sources.tables import read_table, table_path
from quotelake.sources.topics import Topic, read_topic_stream
from quotelake.streaming import tables as LT
from quotelake.streaming.flush import FlushStep
from quotelake.streaming.landing import Landing, land_bars, land_ticks
from quotelake.streaming.minute_bars import MinuteBarStream
from quotelake.streaming.replay import replay_report, replay_topic
from quotelake.streaming.state import TickChangeStep


def _topic(root: str, table: str) -> Topic:
    return Topic(table, table_path(root, table))


def _landing(base: str) -> Landing:
    return Landing(f"{base}/zone", f"{base}/quarantine", f"{base}/checkpoint")


def _await(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def run_keyed_table(stream: DataFrame, base: str, keys: list[str]) -> str:
    """Run a keyed streaming aggregation to completion into an upsert-log table."""
    table = f"{base}/table"
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(upsert_writer(table, keys))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _await(query)
    return table


def land_bar_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land the bar topic as header CSV by ingest day; returns the zone read back."""
    landing = _landing(run_folder(spark, "land_bar_stream"))
    land_bars(spark, _topic(root, "bar_feed"), landing)
    return read_landed_bars(spark, landing.zone)


def land_tick_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land the tick topic as CSV by broker hour, at most 100 rows a file; returns the
    zone read back."""
    landing = _landing(run_folder(spark, "land_tick_stream"))
    land_ticks(spark, _topic(root, "tick_feed"), landing)
    return read_landed_ticks(spark, landing.zone)


def stream_tick_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tick-to-tick changes on the tick stream, carried per symbol between micro-batches."""
    base = run_folder(spark, "stream_tick_changes")
    step = TickChangeStep(spark, f"{base}/ticks", read_table(spark, root, "watchlist"))
    stream = valid_ticks(read_topic_stream(spark, _topic(root, "tick_feed")))
    query = (
        stream.writeStream.foreachBatch(step)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _await(query)
    return step.result()


def micro_batch_flush(spark: SparkSession, root: str) -> DataFrame:
    """Land the tick topic in batches of more than 100 rows or 60 seconds, whichever comes
    first in each topic partition; returns what each batch holds."""
    base = run_folder(spark, "micro_batch_flush")
    step = FlushStep(spark, f"{base}/landed")
    query = (
        read_topic_stream(spark, _topic(root, "tick_feed"))
        .writeStream.foreachBatch(step)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _await(query)
    return step.batches()


def stream_tick_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The tick stream with producer retries removed: first copy of each message."""
    base = run_folder(spark, "stream_tick_dedupe")
    table = run_keyed_table(LT.first_copies(read_topic_stream(spark, _topic(root, "tick_feed"))), base, LT.DEDUPE_KEY)
    return read_keyed_table(spark, table, LT.DEDUPE_KEY).select("topic", "partition", "offset", "key", "value")


def stream_latest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol the newest tick in tick order, kept current from the stream."""
    base = run_folder(spark, "stream_latest_quotes")
    stream = valid_ticks(read_topic_stream(spark, _topic(root, "tick_feed")))
    table = run_keyed_table(LT.latest_quotes(stream), base, LT.LATEST_QUOTE_KEY)
    return read_keyed_table(spark, table, LT.LATEST_QUOTE_KEY)


def stream_daily_ohlcv(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol-day OHLCV upserted from the stream; late ticks included."""
    base = run_folder(spark, "stream_daily_ohlcv")
    stream = valid_ticks(read_topic_stream(spark, _topic(root, "tick_feed")))
    table = run_keyed_table(LT.daily_ohlcv(stream), base, LT.DAILY_OHLCV_KEY)
    return read_keyed_table(spark, table, LT.DAILY_OHLCV_KEY)


def stream_bar_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Bar topic merged into the keyed bar table as it streams; rejects quarantined."""
    base = run_folder(spark, "stream_bar_upsert")
    stream = read_topic_stream(spark, _topic(root, "bar_feed"))
    rejects = (
        MSG.quarantine(stream, MSG.BAR)
        .writeStream.format("parquet")
        .option("path", f"{base}/quarantine")
        .option("checkpointLocation", f"{base}/checkpoint_quarantine")
        .trigger(availableNow=True)
        .start()
    )
    table = run_keyed_table(LT.bar_table(MSG.decode_bars(stream)), base, ["symbol", "date"])
    _await(rejects)
    return read_keyed_table(spark, table, ["symbol", "date"]).withColumn("versions", F.col("versions").cast("bigint"))


def stream_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running counts per topic, arrival hour, status and reason over both topics."""
    base = run_folder(spark, "stream_reject_counts")
    ticks = read_topic_stream(spark, _topic(root, "tick_feed"))
    bars = read_topic_stream(spark, _topic(root, "bar_feed"))
    table = run_keyed_table(LT.reject_counts(ticks, bars), base, LT.REJECT_COUNT_KEY)
    keyed = spark.read.parquet(table)
    latest = read_keyed_table(spark, table, LT.REJECT_COUNT_KEY) if keyed.columns else keyed
    return latest.select("topic", "hour", "status", "reason", "records")


def stream_heavy_symbols(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Symbols with at least ``min_share`` of the tick traffic, from exact running counts."""
    base = run_folder(spark, "stream_heavy_symbols")
    aligned = MSG.align_ticks(read_topic_stream(spark, _topic(root, "tick_feed")))
    counted = aligned.withColumn("symbol", normalize_symbol(F.col("symbol")))
    table = run_keyed_table(LT.symbol_counts(counted), base, LT.HEAVY_KEY)
    counts = read_keyed_table(spark, table, LT.HEAVY_KEY)
    total = counts.select(F.sum("est_records")).scalar()
    return counts.withColumn("share", F.col("est_records") / total).where(F.col("share") >= min_share).select(
        "symbol", "est_records", "share"
    )


def stream_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars from the tick stream with a ten-minute allowance for late ticks."""
    base = run_folder(spark, "stream_minute_bars")
    step = MinuteBarStream(spark, f"{base}/bars")
    stream = valid_ticks(read_topic_stream(spark, _topic(root, "tick_feed")))
    query = (
        stream.writeStream.foreachBatch(step)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _await(query)
    step.close_minutes()
    return step.result()


def stream_price_alerts(spark: SparkSession, root: str, limit: float = 3.0) -> DataFrame:
    """One alert per symbol, day and direction once a live price has moved by ``limit``
    percent from the previous session's close."""
    base = run_folder(spark, "stream_price_alerts")
    stream = valid_ticks(read_topic_stream(spark, _topic(root, "tick_feed")))
    table = run_keyed_table(LT.price_alerts(stream, limit), base, LT.ALERT_KEY)
    return read_keyed_table(spark, table, LT.ALERT_KEY)


def topic_replay(spark: SparkSession, root: str, start: str | dt.datetime = dt.datetime(2025, 12, 22)) -> DataFrame:
    """Replay both topics from ``start`` (a UTC time, ``earliest`` or ``latest``) and report
    what was landed again per partition and hour."""
    base = run_folder(spark, "topic_replay")
    ticks = replay_topic(spark, _topic(root, "tick_feed"), MSG.TICK, start, f"{base}/ticks")
    bars = replay_topic(spark, _topic(root, "bar_feed"), MSG.BAR, start, f"{base}/bars")
    return replay_report(ticks.unionByName(bars))
