"""Message topics: Kafka, or a folder of broker-shaped Parquet rows standing in for it.

Both give rows of the broker shape (key, value, topic, partition, offset, timestamp,
timestampType), so every operator downstream is the same. The file stand-in is what
runs where no broker is reachable; a stream over it reads files in name order, so a
topic written as several files replays as several micro-batches.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas as S
from quotelake.functions.times import utc_instant_literal


@dataclass(frozen=True)
class Topic:
    """Where a topic lives: ``kafka`` with ``options`` (kafka.bootstrap.servers, ...)
    and ``name``, or ``files`` under ``path``."""

    name: str
    path: str | None = None
    kind: str = "files"
    options: dict[str, str] = field(default_factory=dict)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def _stream_path(spark: SparkSession, path: str) -> str:
    # The file stream source lists folders; a single stored file is matched through a
    # one-file glob on its own name instead.
    if _is_file(spark, path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """The whole topic as a batch DataFrame."""
    if topic.kind == "kafka":
        return (
            spark.read.format("kafka")
            .options(**topic.options)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .load()
            .select(*S.MESSAGE.fieldNames())
        )
    return spark.read.schema(S.MESSAGE).parquet(topic.path)


def kafka_stream_options(
    topic: Topic,
    tasks: int,
    max_records_per_trigger: int | None = None,
    starting: str = "earliest",
    skip_lost_records: bool = False,
    flush_records: int | None = None,
    flush_after: str = "60s",
) -> dict[str, str]:
    """The Kafka reader's options for ``read_topic_stream``. Topic partitions are split into
    at least ``tasks`` tasks. Options of the topic itself come last and win."""
    options = {
        "subscribe": topic.name,
        "startingOffsets": starting,
        "failOnDataLoss": str(not skip_lost_records).lower(),
        "minPartitions": str(tasks),
    }
    if flush_records:
        options |= {"minOffsetsPerTrigger": str(flush_records), "maxTriggerDelay": flush_after}
    if max_records_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_records_per_trigger)
    return options | topic.options


def read_topic_stream(
    spark: SparkSession,
    topic: Topic,
    max_records_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
    starting: str = "earliest",
    skip_lost_records: bool = False,
    flush_records: int | None = None,
    flush_after: str = "60s",
) -> DataFrame:
    """The topic as a stream.

    On Kafka, the stream begins at ``starting`` (``earliest``, ``latest`` or offsets as
    JSON). Records that the broker dropped before they were read stop it, unless
    ``skip_lost_records`` is set. ``max_records_per_trigger`` bounds a micro-batch. With
    ``flush_records`` a micro-batch waits for that many records, or for ``flush_after``,
    whichever comes first. On files, ``max_files_per_trigger`` bounds a micro-batch.
    """
    if topic.kind == "kafka":
        options = kafka_stream_options(
            topic, spark.sparkContext.defaultParallelism, max_records_per_trigger, starting, skip_lost_records, flush_records, flush_after
        )
        return spark.readStream.format("kafka").options(**options).load().select(*S.MESSAGE.fieldNames())
    reader = spark.readStream.schema(S.MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(_stream_path(spark, topic.path))
    if _is_file(spark, topic.path):
        # One stored file arrives as one split; spread it so a micro-batch uses every core.
        stream = stream.repartition(spark.sparkContext.defaultParallelism)
    return stream


def as_messages(rows: DataFrame, topic_name: str, append_time: dt.datetime | None = None) -> DataFrame:
    """Key/value rows as broker records of a fresh topic with one partition.

    Offsets rise in the order of the rows, with gaps. The append time is ``append_time``
    (UTC), or the current time. A Kafka broker assigns all of these itself.
    """
    return rows.select(
        "key",
        "value",
        F.lit(topic_name).alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        (utc_instant_literal(append_time) if append_time else F.current_timestamp()).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(messages: DataFrame, topic: Topic) -> None:
    """Append broker-shaped messages to the topic (Kafka or the file stand-in)."""
    if topic.kind == "kafka":
        messages.select("key", "value").write.format("kafka").options(**topic.options).option(
            "topic", topic.name
        ).save()
        return
    messages.select(*S.MESSAGE.fieldNames()).write.mode("append").parquet(topic.path)
