"""Queries that SQL can state, compared with DuckDB over the same stored tables,
including the odd copy of the tables with nulls, repeats and repeated keys."""

import os

import pytest

from helpers import assert_same_rows, data_dir, duckdb_result
from quotelake.jobs import bars as JB
from quotelake.jobs import returns as JR
from quotelake.jobs import runs as JRN
from quotelake.jobs import streams as JS
from quotelake.jobs import ticks as JT

CASES = {
    "scan_history": (JB.scan_history, JB.SCAN_HISTORY_SQL),
    "filter_date_range": (JB.filter_date_range, JB.FILTER_DATE_RANGE_SQL),
    "filter_watchlist": (JB.filter_watchlist, JB.FILTER_WATCHLIST_SQL),
    "normalize_bars": (JB.normalize_bars, JB.NORMALIZED_BARS_SQL),
    "stamp_batch": (JB.stamp_batch, JB.STAMPED_BARS_SQL),
    "read_raw_bars": (JB.read_raw_bars, JB.RAW_BARS_SQL),
    "record_count": (JB.record_count, JB.RAW_BAR_COUNT_SQL),
    "daily_metrics": (JB.daily_metrics, JB.DAILY_METRICS_SQL),
    "daily_summary": (JB.daily_summary, JB.DAILY_SUMMARY_SQL),
    "preview": (JB.preview, JB.SUMMARY_PREVIEW_SQL),
    "bar_quality_quarantine": (JB.bar_quality_quarantine, JB.BAR_QUARANTINE_SQL),
    "daily_returns": (JR.daily_returns, JR.DAILY_RETURNS_SQL),
    "rolling_volatility": (JR.rolling_volatility, JR.ROLLING_VOLATILITY_SQL),
    "top_movers": (JR.top_movers, JR.TOP_MOVERS_SQL),
    "market_beta": (JR.market_beta, JR.MARKET_BETA_SQL),
    "return_correlations": (JR.return_correlations, JR.RETURN_CORRELATIONS_SQL),
    "decode_bar_messages": (JB.decode_bar_messages, JB.DECODED_BARS_SQL),
    "bar_partition_keys": (JB.bar_partition_keys, JB.BAR_FOLDERS_SQL),
    "latest_bar_upsert": (JB.latest_bar_upsert, JB.LATEST_BARS_SQL),
    "bar_revisions": (JB.bar_revisions, JB.BAR_REVISIONS_SQL),
    "watchlist_coverage": (JB.watchlist_coverage, JB.WATCHLIST_COVERAGE_SQL),
    "vendor_feed_reconcile": (JB.vendor_feed_reconcile, JB.VENDOR_FEED_RECONCILE_SQL),
    "split_rejects": (JT.split_rejects, JT.SPLIT_REJECTS_SQL),
    "decode_messages": (JT.decode_messages, JT.DECODED_TICKS_SQL),
    "align_tick_schema": (JT.align_tick_schema, JT.ALIGNED_TICKS_SQL),
    "tick_partition_keys": (JT.tick_partition_keys, JT.TICK_FOLDERS_SQL),
    "parse_quotes": (JT.parse_quotes, JT.PARSED_QUOTES_SQL),
    "tick_changes": (JT.tick_changes, JT.TICK_CHANGES_SQL),
    "ticks_daily_bars": (JT.ticks_daily_bars, JT.TICK_DAILY_BARS_SQL),
    "minute_bars": (JT.minute_bars, JT.TICK_MINUTE_BARS_SQL),
    "hourly_tick_counts": (JT.hourly_tick_counts, JT.HOURLY_TICK_COUNTS_SQL),
    "daily_vwap": (JT.daily_vwap, JT.DAILY_VWAP_SQL),
    "intraday_extreme_times": (JT.intraday_extreme_times, JT.INTRADAY_EXTREME_TIMES_SQL),
    "dedupe_tick_messages": (JT.dedupe_tick_messages, JT.FIRST_COPIES_SQL),
    "out_of_order_ticks": (JT.out_of_order_ticks, JT.OUT_OF_ORDER_TICKS_SQL),
    "tick_feed_gaps": (JT.tick_feed_gaps, JT.TICK_FEED_GAPS_SQL),
    "tick_outliers": (JT.tick_outliers, JT.TICK_OUTLIERS_SQL),
    "reject_reason_counts": (JT.reject_reason_counts, JT.REJECT_REASON_COUNTS_SQL),
    "ingest_report": (JT.ingest_report, JT.INGEST_REPORT_SQL),
    "bar_tick_reconcile": (JT.bar_tick_reconcile, JT.BAR_TICK_RECONCILE_SQL),
    "tick_bar_vwap_reconcile": (JT.tick_bar_vwap_reconcile, JT.TICK_BAR_VWAP_RECONCILE_SQL),
    "split_adjusted_history": (JR.split_adjusted_history, JR.SPLIT_ADJUSTED_HISTORY_SQL),
    "run_latency_report": (JB.run_latency_report, JB.RUN_LATENCY_SQL),
    "daily_bar_gaps": (JB.daily_bar_gaps, JB.DAILY_BAR_GAPS_SQL),
    "minute_price_fill": (JT.minute_price_fill, JT.MINUTE_PRICE_FILL_SQL),
}

# Runs and streams write under the checkpoint folder; checked on the smallest tables.
RUN_CASES = {
    "daily_metrics_job": (JRN.daily_metrics_job, JB.INGEST_DAY_METRICS_SQL),
    "historical_ingest_run": (JRN.historical_ingest_run, JB.HISTORICAL_INGEST_RUN_SQL),
    "tick_archive": (JT.tick_archive, JT.TICK_ARCHIVE_SQL),
    "history_backfill": (JRN.history_backfill, JB.HISTORY_BACKFILL_SQL),
    "land_bar_stream": (JS.land_bar_stream, JB.LANDED_BAR_STREAM_SQL),
    "land_tick_stream": (JS.land_tick_stream, JT.LANDED_TICK_STREAM_SQL),
    "stream_bar_upsert": (JS.stream_bar_upsert, JB.LATEST_BARS_SQL),
    "stream_latest_quotes": (JS.stream_latest_quotes, JT.LATEST_QUOTES_SQL),
    "stream_daily_ohlcv": (JS.stream_daily_ohlcv, JT.TICK_DAILY_BARS_SQL),
    "stream_tick_dedupe": (JS.stream_tick_dedupe, JT.STREAM_TICK_DEDUPE_SQL),
    "stream_reject_counts": (JS.stream_reject_counts, JT.STREAM_REJECT_COUNTS_SQL),
    "stream_heavy_symbols": (JS.stream_heavy_symbols, JT.HEAVY_SYMBOLS_SQL),
    "stream_tick_changes": (JS.stream_tick_changes, JT.STREAM_TICK_CHANGES_SQL),
    "stream_price_alerts": (JS.stream_price_alerts, JT.PRICE_ALERTS_SQL),
    "topic_replay": (JS.topic_replay, JT.TOPIC_REPLAY_SQL),
    "stream_minute_bars": (JS.stream_minute_bars, JT.STREAM_MINUTE_BARS_SQL),
}


@pytest.mark.parametrize("name", sorted(RUN_CASES))
def test_runs_and_streams_match_duckdb(spark, name):
    root = os.path.join(data_dir(), "odd")
    job, sql = RUN_CASES[name]
    assert_same_rows(job(spark, root).toPandas(), duckdb_result(root, sql), rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, folder, name):
    root = os.path.join(data_dir(), folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root).toPandas(), duckdb_result(root, sql), rel=1e-6)


@pytest.mark.parametrize("name", ["daily_returns", "market_beta", "return_correlations", "top_movers"])
def test_return_analytics_at_larger_scale(spark, name):
    root = os.path.join(data_dir(), "sf0.1")
    job, sql = CASES[name]
    assert_same_rows(job(spark, root).toPandas(), duckdb_result(root, sql), rel=1e-6)
