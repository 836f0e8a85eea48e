"""Run jobs: publishing, the daily metrics job and end-to-end runs.

Each call works in a fresh folder under the session's checkpoint root, so runs never
share a topic, zone or checkpoint by accident.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotelake.plans import daily_run as DR
from quotelake.plans import live_chain as LC
from quotelake.session import run_folder
from quotelake.sources.tables import read_table
from quotelake.sources.topics import Topic


def publish_history_bars(
    spark: SparkSession, root: str, start="2025-12-22", end=None, run_time="2025-12-23 06:00:00"
) -> DataFrame:
    """Publish a date range of watchlist vendor bars as stamped bar messages; returns
    the published messages read back with their decoded fields."""
    topic = Topic(DR.BAR_TOPIC, f"{run_folder(spark, 'publish_history_bars')}/topic")
    DR.publish_history_bars(
        read_table(spark, root, "vendor_history"), read_table(spark, root, "watchlist"), topic, start, end, run_time
    )
    return DR.published_bars(spark, topic)


def quote_tick_feed(spark: SparkSession, root: str) -> DataFrame:
    """Publish every parsed stored quote as a tick message; returns them read back."""
    topic = Topic(LC.TICK_TOPIC, f"{run_folder(spark, 'quote_tick_feed')}/topic")
    LC.publish_quote_ticks(read_table(spark, root, "quote_responses"), topic)
    return LC.published_ticks(spark, topic)


def daily_metrics_job(spark: SparkSession, root: str, day="2025-12-23", close: str = "first") -> DataFrame:
    """Metrics for one ingest day of the stored raw bar zone, written by run day and
    symbol; returns the rows written (none when the day is empty)."""
    processed = f"{run_folder(spark, 'daily_metrics_job')}/processed"
    if not DR.daily_metrics_for_day(read_table(spark, root, "landed_bars"), processed, day, close):
        return DR.empty_metrics(spark)
    return DR.read_run_metrics(spark, processed, day)


def historical_ingest_run(spark: SparkSession, root: str, trading_day="2025-12-22", run_time=None) -> DataFrame:
    """One daily run end to end: publish the trading day, land it, write its metrics."""
    day = dt.date.fromisoformat(trading_day) if isinstance(trading_day, str) else trading_day
    folders = DR.RunFolders.under(run_folder(spark, "historical_ingest_run"))
    return DR.run_day(
        spark,
        read_table(spark, root, "vendor_history"),
        read_table(spark, root, "watchlist"),
        folders,
        day,
        day + dt.timedelta(days=1),
        run_time,
    )


def history_backfill(
    spark: SparkSession, root: str, start="2025-11-03", end="2026-01-01", run_time="2026-01-02 06:00:00"
) -> DataFrame:
    """Backfill a span of trading days as one run: publish, land, write metrics."""
    folders = DR.RunFolders.under(run_folder(spark, "history_backfill"))
    return DR.run_day(
        spark,
        read_table(spark, root, "vendor_history"),
        read_table(spark, root, "watchlist"),
        folders,
        start,
        end,
        run_time,
    )


def live_tick_chain(spark: SparkSession, root: str) -> DataFrame:
    """Parse stored quotes, publish them as ticks and land them by the run's clock hour."""
    folders = LC.ChainFolders.under(run_folder(spark, "live_tick_chain"))
    return LC.run_chain(spark, read_table(spark, root, "quote_responses"), folders)

