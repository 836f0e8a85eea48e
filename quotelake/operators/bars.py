"""Daily bars: select vendor history, normalise it, stamp it with the run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake import schemas as S
from quotelake.functions.numbers import nan_to_null
from quotelake.functions.text import trim_upper
from quotelake.functions.times import local_date, utc_instant_literal, wall_clock_literal

EXCHANGE_ZONE = "America/New_York"
DEFAULT_TRADING_DAY = dt.date(2025, 12, 22)
DEFAULT_RUN_TIME = dt.datetime(2025, 12, 23, 6, 0, 0)


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def filter_date_range(
    history: DataFrame,
    start: dt.date | str = DEFAULT_TRADING_DAY,
    end: dt.date | str | None = None,
    zone: str = EXCHANGE_ZONE,
) -> DataFrame:
    """Vendor rows whose exchange-local trading day d has start <= d < end.

    ``end`` defaults to the day after ``start``. The comparison is on the calendar
    date in ``zone`` (a New York midnight is 04:00 or 05:00 UTC). The bounds also
    become a UTC range on ``Date`` itself so the scan can skip row groups.
    """
    start = _as_date(start)
    end = _as_date(end) if end is not None else start + dt.timedelta(days=1)
    day = local_date(F.col("Date"), zone)
    # A zone is at most a day away from UTC, so [start - 1, end + 1) in UTC holds every
    # candidate; this coarse bound is what reaches the Parquet reader.
    lo = dt.datetime.combine(start - dt.timedelta(days=1), dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    coarse = (F.col("Date") >= utc_instant_literal(lo)) & (F.col("Date") < utc_instant_literal(hi))
    return history.where(coarse & (day >= F.lit(start)) & (day < F.lit(end)))


def filter_watchlist(history: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Vendor rows whose trimmed, upper-cased symbol is on the watchlist.

    A left-semi join: a row appears once however often the watchlist repeats a
    symbol, and the row is returned as stored. The watchlist is the small side;
    the planner broadcasts it when its measured size is under the broadcast limit
    and falls back to a shuffled join otherwise.
    """
    listed = watchlist.select(F.col("symbol").alias("_listed")).where(F.col("_listed").isNotNull())
    return history.join(listed, trim_upper(F.col("symbol")) == F.col("_listed"), "left_semi")


def normalize_bars(history: DataFrame, zone: str = EXCHANGE_ZONE, keep_splits: bool = False) -> DataFrame:
    """Vendor rows as the seven-column bar: date in the exchange zone, clean symbol,
    NaN prices as null. Zero prices and crossed high/low pass unchanged."""
    extra = [F.col("Stock_Splits")] if keep_splits else []
    return history.select(
        local_date(F.col("Date"), zone).alias("date"),
        trim_upper(F.col("symbol")).alias("symbol"),
        nan_to_null(F.col("Open")).alias("open"),
        nan_to_null(F.col("High")).alias("high"),
        nan_to_null(F.col("Low")).alias("low"),
        nan_to_null(F.col("Close")).alias("close"),
        F.col("Volume").alias("volume"),
        *extra,
    )


def stamp_batch(bars: DataFrame, run_time: dt.datetime | str = DEFAULT_RUN_TIME) -> DataFrame:
    """Add ingestion_time2, batch_id (yyyyMMddHHmmss) and batch_date, one value per call.

    ``run_time`` is the run's UTC clock, passed in so reruns are reproducible.
    """
    stamp = wall_clock_literal(run_time)
    return bars.withColumns(
        {
            "ingestion_time2": stamp,
            "batch_id": F.date_format(stamp, "yyyyMMddHHmmss"),
            "batch_date": F.to_date(stamp),
        }
    )


def bar_partition_keys(bars: DataFrame) -> DataFrame:
    """Zero-padded year, month and day landing folders from the ingest day (batch_date)."""
    return bars.withColumns(
        {
            "year": F.date_format("batch_date", "yyyy"),
            "month": F.date_format("batch_date", "MM"),
            "day": F.date_format("batch_date", "dd"),
        }
    )


def select_run_bars(
    history: DataFrame,
    watchlist: DataFrame,
    start: dt.date | str = DEFAULT_TRADING_DAY,
    end: dt.date | str | None = None,
    run_time: dt.datetime | str = DEFAULT_RUN_TIME,
) -> DataFrame:
    """The bars one daily run publishes: date range, watchlist, normalised, stamped."""
    picked = filter_watchlist(filter_date_range(history, start, end), watchlist)
    return stamp_batch(normalize_bars(picked), run_time).select(*S.STAMPED_BAR_COLUMNS)
