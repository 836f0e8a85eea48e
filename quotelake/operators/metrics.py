"""Per symbol-day OHLCV metrics over raw bars.

``daily_metrics`` keeps every row and adds its group's values through one window
(one shuffle on (symbol, date), one sort); ``daily_summary`` gives one row per group
through a plain aggregation with map-side partial aggregation and no sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["symbol", "date"]
# Order of rows inside a symbol-day; exact repeats are interchangeable.
DEFAULT_ORDER = ["ingestion_time2", "open", "high", "low", "close", "volume"]
METRIC_COLUMNS = ["daily_open", "daily_high", "daily_low", "daily_volume", "daily_close", "daily_change"]
SUMMARY_COLUMNS = [
    "symbol",
    "date",
    "daily_open",
    "daily_high",
    "daily_low",
    "daily_volume",
    "daily_close",
    "daily_change",
]


def _check_close(close: str) -> None:
    if close not in ("first", "last"):
        raise ValueError("close must be 'first' or 'last'")


def percent_change(close: Column, open_: Column) -> Column:
    """(close - open) / open * 100, unrounded; null when either is null or open is 0."""
    return F.try_divide(close - open_, open_) * 100


def daily_metrics(bars: DataFrame, order_by: list[str] | None = None, close: str = "first") -> DataFrame:
    """Every bar row plus daily_open/high/low/volume/close/change of its symbol-day.

    Rows are not collapsed. ``close="first"`` takes the close of the first row in
    ``order_by`` order (ascending, nulls last); ``close="last"`` that of the last.
    """
    _check_close(close)
    order = [F.col(c).asc_nulls_last() for c in (order_by or DEFAULT_ORDER)]
    w = Window.partitionBy(*GROUP).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    picked_close = F.first("close") if close == "first" else F.last("close")
    return bars.withColumns(
        {
            "daily_open": F.first("open").over(w),
            "daily_high": F.max("high").over(w),
            "daily_low": F.min("low").over(w),
            "daily_volume": F.sum("volume").over(w),
            "daily_close": picked_close.over(w),
        }
    ).withColumn("daily_change", percent_change(F.col("daily_close"), F.col("daily_open")))


def _order_key(order_by: list[str]) -> Column:
    """A struct that sorts like ``order_by`` ascending with nulls last."""
    parts = []
    for c in order_by:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def daily_summary(bars: DataFrame, order_by: list[str] | None = None, close: str = "first") -> DataFrame:
    """One row per symbol-day with the same values ``daily_metrics`` attaches."""
    _check_close(close)
    key = _order_key(order_by or DEFAULT_ORDER)
    pick = F.min_by if close == "first" else F.max_by
    return (
        bars.groupBy(*GROUP)
        .agg(
            F.min_by("open", key).alias("daily_open"),
            F.max("high").alias("daily_high"),
            F.min("low").alias("daily_low"),
            F.sum("volume").alias("daily_volume"),
            pick("close", key).alias("daily_close"),
        )
        .withColumn("daily_change", percent_change(F.col("daily_close"), F.col("daily_open")))
        .select(*SUMMARY_COLUMNS)
    )


def preview(summary: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by symbol then date: a small, repeatable look (top-k)."""
    return summary.orderBy("symbol", "date").limit(n)


def record_count(rows: DataFrame) -> DataFrame:
    """Exactly one row: ``rows`` = the number of input rows (0 when empty)."""
    return rows.agg(F.count(F.lit(1)).alias("rows"))
