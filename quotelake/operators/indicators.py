"""Chart indicators and drawdowns on split-adjusted daily closes.

A symbol has one row per trading day, so its rows are bounded by the calendar and may be
handled together.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numbers import nan_to_null
from quotelake.functions.text import trim_upper
from quotelake.functions.times import local_date
from quotelake.operators.bars import EXCHANGE_ZONE
from quotelake.session import ship_library

# Values nearer than this count as equal.
SAME = 1e-9


def adjusted_closes(history: DataFrame) -> DataFrame:
    """Per symbol and trading day with a clear, positive close: the close in today's share
    terms, and the dividends since the previous such day.

    A day whose closes contradict each other has none; its dividends count on the next.
    """
    days = (
        history.select(
            trim_upper(F.col("symbol")).alias("symbol"),
            local_date(F.col("Date"), EXCHANGE_ZONE).alias("date"),
            nan_to_null(F.col("Close")).alias("close"),
            F.when(F.col("Stock_Splits") != 0, F.col("Stock_Splits")).alias("split"),
            F.coalesce(nan_to_null(F.col("Dividends")), F.lit(0.0)).alias("dividend"),
        )
        .where(F.col("date").isNotNull())
        .groupBy("symbol", "date")
        .agg(
            F.when(F.min("close") == F.max("close"), F.max("close")).alias("close"),
            F.max("split").alias("split"),
            F.max("dividend").alias("dividend"),
        )
    )
    in_time = Window.partitionBy("symbol").orderBy("date")
    later = in_time.rowsBetween(1, Window.unboundedFollowing)
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    used = F.col("close") > 0
    stretch = days.withColumns(
        {
            "factor": F.coalesce(F.product("split").over(later), F.lit(1.0)),
            "used_before": F.count(F.when(used, 1)).over(before),
        }
    )
    paid = F.sum(F.col("dividend") / F.col("factor")).over(Window.partitionBy("symbol", "used_before"))
    return stretch.withColumn("dividends", paid).where(used).select(
        "symbol", "date", (F.col("close") / F.col("factor")).alias("close"), "dividends"
    )


def drawdowns(closes: DataFrame) -> DataFrame:
    """Per symbol the growth of a holding with dividends reinvested, and its deepest fall.

    ``closes`` are ``adjusted_closes``. The dates say when the fall began, reached its
    bottom and was made good; without a fall they are null and ``max_drawdown`` is 0.
    """
    in_time = Window.partitionBy("symbol").orderBy("date")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("symbol")
    step = F.coalesce((F.col("close") + F.col("dividends")) / F.lag("close").over(in_time), F.lit(1.0))
    fall = F.col("value") / F.col("top") - 1
    marked = (
        closes.withColumn("step", step)
        .withColumn("value", F.product("step").over(so_far))
        .withColumn("top", F.max("value").over(so_far))
        .withColumn("fall", fall)
        .withColumn("deepest", F.min("fall").over(whole))
        .withColumn("trough", F.min(F.when(F.col("fall") <= F.col("deepest") + SAME, F.col("date"))).over(whole))
        .withColumn("height", F.max(F.when(F.col("date") == F.col("trough"), F.col("top"))).over(whole))
    )
    fell = F.col("deepest") < -SAME
    at_height = fell & (F.col("value") >= F.col("height") * (1 - SAME))
    return marked.groupBy("symbol").agg(
        F.count("*").alias("days"),
        F.max_by("value", "date").alias("growth"),
        F.min(F.when(fell, F.col("deepest")).otherwise(0.0)).alias("max_drawdown"),
        F.min(F.when(at_height & (F.col("date") < F.col("trough")), F.col("date"))).alias("peak_date"),
        F.min(F.when(fell, F.col("trough"))).alias("trough_date"),
        F.min(F.when(at_height & (F.col("date") > F.col("trough")), F.col("date"))).alias("recovered_date"),
    )


def _smoothed_from(values: pd.Series, start: int) -> pd.Series:
    """The mean of the first ``start`` values, then a fourteenth of the way to each new one."""
    first = pd.Series([values.iloc[:start].mean()], index=values.index[start - 1 : start])
    return pd.concat([first, values.iloc[start:]]).ewm(alpha=1 / 14, adjust=False).mean()


def _indicators(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("date", ignore_index=True)
    close = rows["close"]
    change = close.diff().iloc[1:]
    rows["sma20"], rows["sma50"] = close.rolling(20).mean(), close.rolling(50).mean()
    rows["rsi14"] = float("nan")
    if len(change) >= 14:
        gain, loss = _smoothed_from(change.clip(lower=0), 14), _smoothed_from(-change.clip(upper=0), 14)
        rows["rsi14"] = 100 * gain / (gain + loss)
    rows["macd"] = close.ewm(span=12, adjust=False).mean() - close.ewm(span=26, adjust=False).mean()
    rows["macd_signal"] = rows["macd"].ewm(span=9, adjust=False).mean()
    return rows


def technical_indicators(closes: DataFrame) -> DataFrame:
    """Moving averages, relative strength index and MACD of ``adjusted_closes``.

    Averages over 20 and 50 days and the index over 14 changes are null until there are
    as many; the index is also null while the close has never moved.
    """
    ship_library(closes.sparkSession)
    numbers = ["close", "sma20", "sma50", "rsi14", "macd", "macd_signal"]
    shape = "symbol string, date date, " + ", ".join(f"{c} double" for c in numbers)
    found = closes.select("symbol", "date", "close").groupBy("symbol").applyInPandas(_indicators, shape)
    return found.select("symbol", "date", *[nan_to_null(F.col(c)).alias(c) for c in numbers])
