"""Land the bar and tick topics in the raw zone, quarantining rejects.

Each topic is consumed by two streaming queries over the same source and checkpoint
folder: accepted records go to the CSV zone, rejects to a Parquet quarantine with
their position and reason. Spark's file sink commits files in its ``_spark_metadata``
log together with the source offsets, so a restart on the same checkpoint neither
loses nor repeats a record, and readers of the zone root see committed files only.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake import schemas as S
from quotelake.functions.times import utc_wall_clock
from quotelake.operators.bars import bar_partition_keys
from quotelake.operators.messages import BAR, TICK, align_ticks, decode_bars, quarantine
from quotelake.sinks.lake import BAR_FOLDERS, CSV_OPTIONS, TICK_FOLDERS
from quotelake.sources.topics import Topic, read_topic_stream

# Flush policy of the tick landing: a micro-batch at least every ``trigger``, files of
# at most ``max_rows_per_file`` rows.
DEFAULT_TICK_TRIGGER = "60 seconds"
DEFAULT_ROWS_PER_FILE = 100
# A CSV file with line breaks in its texts is read by one task, so bar files are bounded too.
BAR_ROWS_PER_FILE = 200_000


# Where Hadoop's native library is missing, its usual class for local and mounted disks starts
# a ``chmod`` process for every file and another for its ``.crc`` file; each takes longer than
# writing 100 rows. This class writes no ``.crc`` files. Other storage, such as HDFS or S3, has
# classes of its own.
_SMALL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """File sinks that are started inside write many small files to a disk faster. A class
    that the session names for such disks is kept."""
    named = spark.conf.get("fs.file.impl", None) or spark.sparkContext._jsc.hadoopConfiguration().get("fs.file.impl")
    new = {} if named else _SMALL_FILES
    for name, value in new.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in new:
            spark.conf.unset(name)


@dataclass(frozen=True)
class Landing:
    """Folders of one landing: CSV zone, quarantine and the checkpoint root."""

    zone: str
    quarantine: str
    checkpoint: str


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or DEFAULT_TICK_TRIGGER)


def _run(queries: list[StreamingQuery], available_now: bool) -> list[StreamingQuery]:
    if available_now:
        for q in queries:
            q.awaitTermination()
            if q.exception():
                raise q.exception()
    return queries


def _quarantine_query(stream: DataFrame, kind: str, landing: Landing, available_now: bool, interval: str | None):
    rejects = quarantine(stream, kind)
    writer = (
        rejects.writeStream.format("parquet")
        .option("path", landing.quarantine)
        .option("checkpointLocation", f"{landing.checkpoint}/quarantine")
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def land_bars(
    spark: SparkSession,
    topic: Topic,
    landing: Landing,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    max_records_per_trigger: int | None = None,
    starting: str = "earliest",
    max_rows_per_file: int = BAR_ROWS_PER_FILE,
) -> list[StreamingQuery]:
    """Consume the bar topic and land each accepted stamped bar once as header CSV under
    year=/month=/day= of its ingest day (batch_date), no file holding more than
    ``max_rows_per_file`` rows. On Kafka a new landing begins at ``starting``, for example
    ``latest``.

    With ``available_now`` the queries stop once caught up and this call waits for them.
    """
    stream = read_topic_stream(spark, topic, max_records_per_trigger, max_files_per_trigger, starting)
    bars = bar_partition_keys(decode_bars(stream)).select(*S.STAMPED_BAR_COLUMNS, *BAR_FOLDERS)
    writer = (
        bars.writeStream.format("csv")
        .options(**CSV_OPTIONS)
        .option("maxRecordsPerFile", str(max_rows_per_file))
        .option("path", landing.zone)
        .option("checkpointLocation", f"{landing.checkpoint}/zone")
        .partitionBy(*BAR_FOLDERS)
        .outputMode("append")
    )
    zone_q = _trigger(writer, available_now, interval).start()
    return _run([zone_q, _quarantine_query(stream, BAR, landing, available_now, interval)], available_now)


def tick_landing_rows(stream: DataFrame, landing_time: str = "broker") -> DataFrame:
    """Accepted ticks in the fixed landing columns plus their ingest-hour folders.

    The landing time is the broker append time in UTC (``broker``) or the clock of
    the run (``clock``).
    """
    # Ticks that arrived together are written together, so that few files are less than full.
    arrived = F.floor(F.col("offset") / (20 * DEFAULT_ROWS_PER_FILE))
    # The number of tasks is given, as small files take longer than their bytes suggest: Spark
    # would merge partitions until a task or two are left for each core.
    spark = stream.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    ticks = align_ticks(stream).repartition(tasks, "topic", "partition", arrived)
    when = utc_wall_clock(F.col("broker_time")) if landing_time == "broker" else utc_wall_clock(F.current_timestamp())
    return ticks.select(
        *S.TICK_COLUMNS,
        F.date_format(when, "yyyy").alias("year"),
        F.date_format(when, "MM").alias("month"),
        F.date_format(when, "dd").alias("day"),
        F.date_format(when, "HH").alias("hour"),
    )


def land_ticks(
    spark: SparkSession,
    topic: Topic,
    landing: Landing,
    available_now: bool = True,
    interval: str | None = DEFAULT_TICK_TRIGGER,
    max_rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    landing_time: str = "broker",
    max_files_per_trigger: int | None = None,
    max_records_per_trigger: int | None = None,
    starting: str = "earliest",
) -> list[StreamingQuery]:
    """Consume the tick topic and land every accepted tick once as CSV with one fixed
    header under year=/month=/day=/hour= of its landing time, no file holding more than
    ``max_rows_per_file`` rows. On Kafka a new landing begins at ``starting``."""
    stream = read_topic_stream(spark, topic, max_records_per_trigger, max_files_per_trigger, starting)
    rows = tick_landing_rows(stream, landing_time)
    writer = (
        rows.writeStream.format("csv")
        .options(**CSV_OPTIONS)
        .option("maxRecordsPerFile", str(max_rows_per_file))
        .option("path", landing.zone)
        .option("checkpointLocation", f"{landing.checkpoint}/zone")
        .partitionBy(*TICK_FOLDERS)
        .outputMode("append")
    )
    with small_files(spark):
        zone_q = _trigger(writer, available_now, interval).start()
    return _run([zone_q, _quarantine_query(stream, TICK, landing, available_now, interval)], available_now)
