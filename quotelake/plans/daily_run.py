"""The scheduled daily bar run: publish vendor bars, land them, compute metrics.

Folders are explicit so a scheduler can point one run at shared storage; each step
can also run alone.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas as S
from quotelake.operators import bars as B
from quotelake.operators import metrics as M
from quotelake.functions.times import wall_clock_literal
from quotelake.operators.bar_history import missed_bars
from quotelake.operators.messages import BAR, decode_bars, encode, published
from quotelake.operators.upsert import bar_candidates, finish_bar_table
from quotelake.session import written
from quotelake.sinks import lake
from quotelake.sinks.keyed_table import merge_bar_run
from quotelake.sources import raw_zone
from quotelake.sources.topics import Topic, as_messages, publish, read_topic
from quotelake.streaming.landing import Landing, land_bars

log = logging.getLogger(__name__)

BAR_TOPIC = "mkt.bars.daily"


@dataclass(frozen=True)
class RunFolders:
    """Where one daily run keeps its topic stand-in, raw zone and processed zone."""

    topic: str
    raw_zone: str
    quarantine: str
    checkpoint: str
    processed: str

    @classmethod
    def under(cls, root: str) -> RunFolders:
        root = root.rstrip("/")
        return cls(
            topic=f"{root}/topics/bars",
            raw_zone=f"{root}/raw/historical",
            quarantine=f"{root}/quarantine/bars",
            checkpoint=f"{root}/checkpoints/land_bars",
            processed=f"{root}/processed/historical",
        )


def _as_datetime(value: dt.datetime | str) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)


def bar_messages(selected: DataFrame) -> DataFrame:
    """Stamped bars as bar-topic messages: key = symbol, value = the ten fields as JSON."""
    return encode(selected, "symbol", [F.col(c) for c in S.STAMPED_BAR_COLUMNS])


def publish_history_bars(
    history: DataFrame,
    watchlist: DataFrame,
    topic: Topic,
    start: dt.date | str = B.DEFAULT_TRADING_DAY,
    end: dt.date | str | None = None,
    run_time: dt.datetime | str = B.DEFAULT_RUN_TIME,
) -> None:
    """Publish one message per selected vendor row (date range, watchlist) to the bar
    topic, keyed by symbol and stamped with the run."""
    selected = B.select_run_bars(history, watchlist, start, end, run_time)
    messages = as_messages(bar_messages(selected), topic.name, _as_datetime(run_time))
    publish(messages, topic)


def published_bars(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every message of the bar topic read back: decoded fields beside each message's key and value."""
    order = ["symbol", "date", *S.STAMPED_BAR_COLUMNS[2:]]
    return published(read_topic(spark, topic), BAR).select(*order, "key", "value")


METRICS_COLUMNS = [*S.STAMPED_BAR_COLUMNS, *M.METRIC_COLUMNS]


def daily_metrics_for_day(
    raw_rows: DataFrame,
    processed: str,
    day: dt.date | str,
    close: str = "first",
) -> bool:
    """Metrics for one ingest day of raw bar text rows; writes run_date=D/symbol=S.

    Returns False and writes nothing when the day has no rows. Five rows of the input
    and of the output are logged for a quick look.
    """
    day = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    rows = raw_zone.read_raw_bars(raw_rows, day)
    if rows.isEmpty():
        log.info("ingest day %s has no raw bars; nothing written", day)
        return False
    bars = rows.where(F.col("symbol").isNotNull() & F.col("date").isNotNull()).select(*S.STAMPED_BAR_COLUMNS)
    metrics = M.daily_metrics(bars, close=close).select(*METRICS_COLUMNS)
    log.info("input preview for %s: %s", day, rows.limit(5).collect())
    lake.write_daily_metrics(metrics, processed, day)
    log.info("output preview for %s: %s", day, lake.read_run_metrics(metrics.sparkSession, processed, day).limit(5).collect())
    return True


def read_run_metrics(spark: SparkSession, processed: str, day: dt.date | str) -> DataFrame:
    """One run day's written metrics with ``run_date`` restored."""
    return lake.read_run_metrics(spark, processed, day)


def empty_metrics(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], lake.DAILY_METRICS_SCHEMA).withColumn("run_date", F.lit(None).cast("date"))


def run_day(
    spark: SparkSession,
    history: DataFrame,
    watchlist: DataFrame,
    folders: RunFolders,
    start: dt.date | str = B.DEFAULT_TRADING_DAY,
    end: dt.date | str | None = None,
    run_time: dt.datetime | str | None = None,
) -> DataFrame:
    """Publish [start, end) at ``run_time``, land the topic until caught up, then write
    the metrics of ingest day = date of ``run_time``. Returns the rows written."""
    start_d = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    run_time = _as_datetime(run_time) if run_time else dt.datetime.combine(start_d + dt.timedelta(days=1), dt.time(6))
    topic = Topic(BAR_TOPIC, folders.topic)
    publish_history_bars(history, watchlist, topic, start_d, end, run_time)
    land_bars(spark, topic, Landing(folders.raw_zone, folders.quarantine, folders.checkpoint), available_now=True)
    ingest_day = run_time.date()
    zone_rows = raw_zone.read_bar_zone(spark, folders.raw_zone, ingest_day)
    if not daily_metrics_for_day(zone_rows, folders.processed, ingest_day):
        return empty_metrics(spark)
    return read_run_metrics(spark, folders.processed, ingest_day)


def heal_bar_table(
    table: str, stored: DataFrame, vendor: DataFrame, watchlist: DataFrame, topic: Topic, run_time: dt.datetime
) -> DataFrame:
    """Publish the vendor bars that the stored bar table lacks, merge them into it and return them.

    ``stored`` are the table's candidates at ``table``. If ``run_time`` is later than every
    stamp in the table, a second run finds nothing to publish.
    """
    missed = B.stamp_batch(missed_bars(finish_bar_table(stored), vendor, watchlist), run_time)
    missed = written(missed.select(*S.STAMPED_BAR_COLUMNS), "missed")
    publish(as_messages(bar_messages(missed), topic.name, run_time), topic)
    if days := [r["date"] for r in missed.select("date").distinct().collect()]:
        run = decode_bars(read_topic(missed.sparkSession, topic)).where(F.col("ingestion_time2") == wall_clock_literal(run_time))
        merge_bar_run(table, bar_candidates(run), days)
    return missed
