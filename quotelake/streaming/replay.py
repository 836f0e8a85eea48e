"""Replay a topic from a chosen start, such as the time of an outage."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas as S
from quotelake.functions.times import ntz_to_instant, truncate_wall_clock, utc_instant_literal, utc_wall_clock
from quotelake.operators.messages import classify
from quotelake.session import exists
from quotelake.sources.topics import Topic, read_topic, read_topic_stream

POSITION = ["topic", "partition"]


def first_offsets(records: DataFrame, start: str | dt.datetime) -> DataFrame:
    """Per topic partition the offset (``first``) at which a replay begins.

    ``earliest`` is the first record, ``latest`` the place after the last one. A time (UTC)
    is the lowest offset appended then or later, or else the place after the last record.
    """
    end = F.max("offset") + 1
    if start == "earliest":
        first = F.min("offset")
    elif start == "latest":
        first = end
    else:
        first = F.coalesce(F.min(F.when(F.col("timestamp") >= utc_instant_literal(start), F.col("offset"))), end)
    return records.groupBy(*POSITION).agg(first.alias("first"))


def _stream_from(spark: SparkSession, topic: Topic, start: str | dt.datetime, folder: str) -> DataFrame:
    if topic.kind == "kafka":
        if isinstance(start, str):
            return read_topic_stream(spark, topic, starting=start)
        millis = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        at = {"startingTimestamp": str(millis), "startingOffsetsByTimestampStrategy": "latest"}
        return read_topic_stream(spark, replace(topic, options=topic.options | at))
    # Kept beside the checkpoint, so that a restart goes on from the same start.
    # A broken first attempt has no success marker and is written again.
    starts = f"{folder}/starts"
    if not exists(spark, f"{starts}/_SUCCESS"):
        first_offsets(read_topic(spark, topic), start).coalesce(1).write.mode("overwrite").parquet(starts)
    stream = read_topic_stream(spark, topic).join(spark.read.parquet(starts), POSITION, "left")
    return stream.where(F.col("offset") >= F.coalesce("first", F.lit(0)))


def replay_topic(spark: SparkSession, topic: Topic, kind: str, start: str | dt.datetime, folder: str) -> DataFrame:
    """Land the topic's records from ``start`` on again, under ``folder``, and return them.

    Every record keeps its broker columns and gets a verdict; accepted and rejected ones
    lie in folders of their own (``status=``), apart from the regular zones. A second call
    with the same folder goes on where the first one stopped and repeats nothing.
    """
    judged = classify(_stream_from(spark, topic, start, folder), kind).select(*S.MESSAGE.fieldNames(), "status", "reason")
    query = (
        judged.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", f"{folder}/records")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(judged.schema).parquet(f"{folder}/records")


def replay_report(records: DataFrame) -> DataFrame:
    """Replayed records per topic partition and hour of arrival (UTC), by verdict."""
    hour = ntz_to_instant(truncate_wall_clock(utc_wall_clock(F.col("timestamp")), "hour"), "UTC")
    return records.groupBy(*POSITION, hour.alias("hour")).agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    )
