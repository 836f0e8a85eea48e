"""Tick operators: valid ticks, tick-to-tick changes, roll-ups and feed checks.

Roll-ups use ``groupBy`` with order-aware aggregates (``min_by``/``max_by`` on the
tick order), so they aggregate partially before the shuffle and a hot ticker never
lands whole in one task. Sequence steps go through ``operators.sequence``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake import schemas as S
from quotelake.functions.text import normalize_symbol
from quotelake.functions.times import ntz_to_instant, truncate_wall_clock, utc_micros, utc_wall_clock
from quotelake.operators.messages import align_ticks
from quotelake.operators.sequence import previous_values, prior_maximum

# Tick order within a symbol, and arrival order on the topic.
TICK_ORDER = ["timestamp", "partition", "offset"]
ARRIVAL_ORDER = ["broker_time", "partition", "offset"]


def valid_ticks(feed: DataFrame, *keep: str) -> DataFrame:
    """Accepted tick records with a price and a timestamp; symbol normalised.

    Retried copies stay separate ticks. Columns: topic, partition, offset, symbol,
    price, change, percent_change, volume, timestamp, broker_time, and those of the feed
    named in ``keep``.
    """
    return (
        align_ticks(feed, *keep)
        .where(F.col("price").isNotNull() & F.col("timestamp").isNotNull())
        .withColumn("symbol", normalize_symbol(F.col("symbol")))
    )


def _order_struct(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def cents_change(price: Column, prev: Column) -> tuple[Column, Column]:
    """Change and percent change, each rounded to 2 places half away from zero,
    computed on exact decimals of the prices as written."""
    p = price.try_cast(S.PRICE_DECIMAL)
    q = prev.try_cast(S.PRICE_DECIMAL)
    change = F.round(p - q, 2).try_cast("decimal(18,2)")
    pct = F.round(F.try_divide(change * 100, F.nullif(q, F.lit(0))), 2)
    # Prices beyond the decimal type's range, or so small that it holds 0, are computed
    # as they are.
    fits = F.coalesce(((p != 0) | (price == 0)) & ((q != 0) | (prev == 0)), F.lit(False))
    rough = F.round(price - prev, 2)
    rough_pct = F.round(F.try_divide((price - prev) * 100, F.nullif(prev, F.lit(0.0))), 2)
    return F.when(fits, change.cast("double")).otherwise(rough), F.when(fits, pct.cast("double")).otherwise(rough_pct)


def tick_changes(ticks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each valid tick's change and percent change from the previous tick of its symbol.

    Order: timestamp, partition, offset. The first tick of a symbol is measured
    against the watchlist seed price (null when the symbol has none). Both values are
    null without a previous price; percent change is null when it is 0.
    """
    seeds = watchlist.select(F.col("symbol").alias("_seed_symbol"), F.col("seed_price").alias("_seed"))
    stepped = previous_values(ticks, ["symbol"], TICK_ORDER, ["price"])
    with_seed = stepped.join(seeds, F.col("symbol") == F.col("_seed_symbol"), "left")
    prev = F.coalesce(F.col("prev_price"), F.col("_seed"))
    change, pct = cents_change(F.col("price"), prev)
    return with_seed.select(
        "partition",
        "offset",
        "symbol",
        "price",
        "timestamp",
        prev.alias("prev_price"),
        change.alias("change"),
        pct.alias("percent_change"),
    )


def _ohlcv(group: list[Column | str], with_ticks: bool = True) -> tuple[list[Column | str], list[Column]]:
    order = _order_struct(TICK_ORDER)
    aggs = [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("volume").alias("volume"),
    ]
    if with_ticks:
        aggs.append(F.count(F.lit(1)).alias("ticks"))
    return group, aggs


def ohlcv_aggregates() -> list[Column]:
    """Open, high, low, close, volume and number of ticks, in tick order."""
    return _ohlcv([])[1]


def ticks_daily_bars(ticks: DataFrame) -> DataFrame:
    """One OHLCV bar per symbol and tick date; open/close follow tick order."""
    group, aggs = _ohlcv(["symbol", F.to_date("timestamp").alias("date")])
    return ticks.groupBy(*group).agg(*aggs)


def minute_bars(ticks: DataFrame) -> DataFrame:
    """One OHLCV bar per symbol and minute of tick time, for minutes with ticks."""
    group, aggs = _ohlcv(["symbol", truncate_wall_clock(F.col("timestamp"), "minute").alias("minute")])
    return ticks.groupBy(*group).agg(*aggs)


def hourly_tick_counts(ticks: DataFrame) -> DataFrame:
    """Tick count and volume per symbol and hour of tick time."""
    return ticks.groupBy("symbol", truncate_wall_clock(F.col("timestamp"), "hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("ticks"), F.sum("volume").alias("volume")
    )


def daily_vwap(ticks: DataFrame) -> DataFrame:
    """Volume-weighted average price per symbol and day over ticks with volume > 0."""
    positive = F.col("volume") > 0
    vol = F.sum(F.when(positive, F.col("volume")))
    return ticks.groupBy("symbol", F.to_date("timestamp").alias("date")).agg(
        vol.alias("volume"),
        F.try_divide(F.sum(F.when(positive, F.col("price") * F.col("volume"))), vol).alias("vwap"),
    )


def intraday_extreme_times(ticks: DataFrame) -> DataFrame:
    """Daily high and low per symbol and the time each was first reached, in tick order."""
    first_high = F.struct(-F.col("price"), *[F.col(c) for c in TICK_ORDER])
    first_low = F.struct(F.col("price"), *[F.col(c) for c in TICK_ORDER])
    return ticks.groupBy("symbol", F.to_date("timestamp").alias("date")).agg(
        F.max("price").alias("high"),
        F.min_by("timestamp", first_high).alias("high_time"),
        F.min("price").alias("low"),
        F.min_by("timestamp", first_low).alias("low_time"),
    )


def out_of_order_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks older than the newest earlier-arrived tick of the same symbol, with lateness."""
    prior = prior_maximum(ticks, ["symbol"], ARRIVAL_ORDER, "timestamp", "max_prior")
    return prior.where(F.col("timestamp") < F.col("max_prior")).select(
        "partition",
        "offset",
        "symbol",
        "timestamp",
        "max_prior",
        (utc_micros(F.col("max_prior")) - utc_micros(F.col("timestamp"))).alias("lateness_us"),
    )


def tick_feed_gaps(ticks: DataFrame, threshold_seconds: float = 300) -> DataFrame:
    """Silent stretches: consecutive distinct tick times of a symbol-day more than
    ``threshold_seconds`` apart. Gaps never cross a date."""
    times = ticks.select("symbol", F.to_date("timestamp").alias("date"), "timestamp").distinct()
    stepped = previous_values(times, ["symbol", "date"], ["timestamp"], ["timestamp"])
    seconds = (utc_micros(F.col("timestamp")) - utc_micros(F.col("prev_timestamp"))) / 1e6
    return stepped.where(seconds > threshold_seconds).select(
        "symbol",
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        seconds.alias("gap_seconds"),
    )


def tick_outliers(ticks: DataFrame, max_jump: float = 0.10) -> DataFrame:
    """Ticks whose price is not positive or jumps more than ``max_jump`` from the
    previous tick of the symbol (no seed); flagged ticks still serve as previous."""
    stepped = previous_values(ticks, ["symbol"], TICK_ORDER, ["price"])
    price, prev = F.col("price"), F.col("prev_price")
    flagged = (price <= 0) | (prev <= 0) | (F.abs(price - prev) > F.lit(max_jump) * prev)
    jump = F.when(prev > 0, (price - prev) / prev)
    return stepped.where(F.coalesce(flagged, F.lit(False))).select(
        "partition", "offset", "symbol", "timestamp", "price", "prev_price", jump.alias("jump")
    )


def ingest_latency_quantiles(ticks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile of broker-minus-tick delay per arrival hour.

    ``percentile_approx`` is a mergeable sketch, so each task summarises its rows and
    only summaries cross the shuffle; rank error is at most n / ``accuracy``.
    """
    latency = (F.unix_micros("broker_time") - utc_micros(F.col("timestamp"))) / 1000.0
    hour = truncate_wall_clock(utc_wall_clock(F.col("broker_time")), "hour")
    qs = F.percentile_approx(latency, [0.5, 0.95, 0.99], accuracy)
    return (
        ticks.groupBy(hour.alias("_hour_utc"))
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
        .select(
            ntz_to_instant(F.col("_hour_utc"), "UTC").alias("hour"),
            "n",
            F.col("_q")[0].alias("p50_ms"),
            F.col("_q")[1].alias("p95_ms"),
            F.col("_q")[2].alias("p99_ms"),
        )
    )


def tick_change_quantiles(changes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile of each symbol's percent changes."""
    rows = changes.where(F.col("percent_change").isNotNull())
    qs = F.percentile_approx("percent_change", [0.01, 0.5, 0.99], accuracy)
    return rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q")).select(
        "symbol", "n", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99")
    )


def distinct_symbols_approx(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ticking symbols per tick date."""
    return ticks.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("approx_symbols")
    )


def minute_price_fill(ticks: DataFrame, session_open: str = "14:30", session_close: str = "21:00") -> DataFrame:
    """A last-known price for every symbol in every session minute of its tick span.

    Session minutes run from ``session_open`` up to ``session_close`` (UTC) on every
    date that has a tick of any symbol. Each symbol gets the session minutes from its
    first through its last tick minute; last_price carries the last tick price forward,
    ticks counts the minute's own ticks and filled marks minutes without any. The grid
    is built per symbol from its own span (days, then minutes), so no cross product is
    formed, and the carry-forward window holds one symbol's minutes of the span.
    """
    order = _order_struct(TICK_ORDER)
    minute = truncate_wall_clock(F.col("timestamp"), "minute")
    per_minute = ticks.groupBy("symbol", minute.alias("minute")).agg(
        F.max_by("price", order).alias("_last"), F.count(F.lit(1)).alias("ticks")
    )
    spans = per_minute.groupBy("symbol").agg(F.min("minute").alias("_first"), F.max("minute").alias("_end"))
    days = ticks.select(F.to_date("timestamp").alias("_day")).distinct()
    oh, om = (int(x) for x in session_open.split(":"))
    ch, cm = (int(x) for x in session_close.split(":"))
    open_min, close_min = oh * 60 + om, ch * 60 + cm
    symbol_days = spans.select(
        "symbol", "_first", "_end", F.explode(F.sequence(F.to_date("_first"), F.to_date("_end"))).alias("_day")
    ).join(days, "_day")
    grid = (
        symbol_days.select(
            "symbol",
            "_first",
            "_end",
            F.explode(F.sequence(F.lit(open_min), F.lit(close_min - 1))).alias("_m"),
            "_day",
        )
        .select(
            "symbol",
            "_first",
            "_end",
            (F.col("_day").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("_m"))).alias("minute"),
        )
        .where((F.col("minute") >= F.col("_first")) & (F.col("minute") <= F.col("_end")))
        .select("symbol", "minute", F.lit(True).alias("_grid"))
    )
    both = grid.join(per_minute, ["symbol", "minute"], "full_outer")
    carry = Window.partitionBy("symbol").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    filled = both.withColumn("last_price", F.last("_last", ignorenulls=True).over(carry))
    ticks_in = F.coalesce(F.col("ticks"), F.lit(0)).cast("bigint")
    return filled.where(F.col("_grid")).select(
        "symbol", "minute", "last_price", ticks_in.alias("ticks"), (ticks_in == 0).alias("filled")
    )


def ewma_prices(ticks: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted moving average of each symbol's tick price, in tick order."""
    from quotelake.operators.smoothing import ewma_prices as _ewma

    return _ewma(ticks, alpha)
