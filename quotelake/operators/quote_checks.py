"""Checks of the quote vendor: how old its answers are, and whether ticks agree with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.text import normalize_symbol
from quotelake.functions.times import truncate_wall_clock, utc_micros
from quotelake.operators.quotes import parse_quotes
from quotelake.operators.sequence import last_known

# First and last session hour (UTC) that the vendor is expected to serve.
SESSION_HOURS = (14, 20)


def _seconds(start: Column, end: Column) -> Column:
    return (utc_micros(end) - utc_micros(start)) / 1e6


def quote_staleness(responses: DataFrame) -> DataFrame:
    """Per symbol and session hour, the age of its newest response and newest quote at the
    hour's end.

    Session hours exist on every date with a response of any symbol. A symbol has rows
    from its first response on, also when the vendor no longer serves it.
    """
    named = responses.withColumn("requested", normalize_symbol(F.col("symbol"))).where(
        F.col("requested").isNotNull() & F.col("fetched_at").isNotNull()
    )
    hour = truncate_wall_clock(F.col("at"), "hour").alias("hour")
    asked = named.select(F.col("requested").alias("symbol"), F.col("fetched_at").alias("at"))
    answered = parse_quotes(named, keep=("requested",)).select(F.col("requested").alias("symbol"), F.col("timestamp").alias("at"))
    counted = asked.groupBy("symbol", hour).agg(F.count("*").alias("responses"), F.max("at").alias("response_at"))
    quoted = answered.groupBy("symbol", hour).agg(F.count("*").alias("quotes"), F.max("at").alias("quote_at"))
    # One row: the dates of the whole table, bounded by the calendar.
    dates = responses.where(F.col("fetched_at").isNotNull()).select(F.collect_set(F.to_date("fetched_at")))
    session = (
        counted.select("symbol")
        .distinct()
        .withColumn("date", F.explode(dates.scalar()))
        .withColumn("h", F.explode(F.sequence(F.lit(SESSION_HOURS[0]), F.lit(SESSION_HOURS[1]))))
        .select(
            "symbol",
            F.make_timestamp_ntz(F.year("date"), F.month("date"), F.dayofmonth("date"), "h", F.lit(0), F.lit(0)).alias("hour"),
            F.lit(True).alias("session"),
        )
    )
    hours = (
        session.unionByName(counted, allowMissingColumns=True)
        .unionByName(quoted, allowMissingColumns=True)
        .groupBy("symbol", "hour")
        .agg(
            F.max("session").alias("session"),
            F.coalesce(F.sum("responses"), F.lit(0)).alias("responses"),
            F.coalesce(F.sum("quotes"), F.lit(0)).alias("quotes"),
            F.max("response_at").alias("response_at"),
            F.max("quote_at").alias("quote_at"),
        )
    )
    so_far = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("hour") + F.expr("INTERVAL 1 HOUR")
    return (
        hours.withColumns(
            {"last_response_at": F.max("response_at").over(so_far), "last_quote_at": F.max("quote_at").over(so_far)}
        )
        .where(F.col("session") & F.col("last_response_at").isNotNull())
        .select(
            "symbol",
            "hour",
            "responses",
            "quotes",
            "last_response_at",
            _seconds(F.col("last_response_at"), end).alias("response_age_s"),
            "last_quote_at",
            _seconds(F.col("last_quote_at"), end).alias("quote_age_s"),
        )
    )


def check_quotes(quotes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Every parsed quote beside the last tick of its symbol at or before its fetch time.

    ``ticks`` are valid ticks; those without a positive price are left out. A quote
    without such a tick keeps its row, with nulls.
    """
    priced = ticks.where(F.col("price") > 0).select(
        "symbol",
        "timestamp",
        F.lit(False).alias("is_quote"),
        "partition",
        "offset",
        F.struct("price", "timestamp").alias("tick"),
    )
    asked = quotes.select(
        normalize_symbol(F.col("symbol")).alias("symbol"), "timestamp", F.lit(True).alias("is_quote"), F.col("price").alias("quote_price")
    )
    both = priced.unionByName(asked, allowMissingColumns=True)
    order = ["timestamp", "is_quote", "partition", "offset"]
    known = last_known(both, ["symbol"], order, "tick", "latest", wanted=F.col("is_quote"))
    price = F.col("latest.price")
    return known.select(
        "symbol",
        F.col("timestamp").alias("fetched_at"),
        "quote_price",
        price.alias("tick_price"),
        _seconds(F.col("latest.timestamp"), F.col("timestamp")).alias("tick_age_s"),
        ((F.col("quote_price") - price) / price * 100).alias("diff_pct"),
    )
