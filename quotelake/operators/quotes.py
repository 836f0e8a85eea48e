"""Stored quote-vendor responses to ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators.messages import encode

# The vendor's quote envelope and the fields a tick needs, as the vendor names them.
ENVELOPE = "Global Quote"
SYMBOL_FIELD = "01. symbol"
PRICE_FIELD = "05. price"
VOLUME_FIELD = "06. volume"
CHANGE_FIELD = "09. change"
PERCENT_FIELD = "10. change percent"

_BODY = T.StructType([T.StructField(ENVELOPE, T.MapType(T.StringType(), T.StringType()))])
_DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast("double"))


def _integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_TEXT), F.trim(text).try_cast("bigint"))


def parse_quotes(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One tick per response that holds a complete, readable quote; others are dropped.

    symbol is the quoted symbol as written; percent_change strips '%' from both ends;
    change values pass through unrecomputed; timestamp is the fetch time. Columns named in
    ``keep`` are passed on.
    """
    # Read as the one element of an array, so that text after the object is noticed.
    whole = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(_BODY), {"allowSingleQuotes": "false"})
    quote = F.when(F.size(whole) == 1, F.get(whole, F.lit(0))[ENVELOPE])

    def field(name: str) -> Column:
        return F.try_element_at(quote, F.lit(name))

    ticks = responses.select(
        field(SYMBOL_FIELD).alias("symbol"),
        _decimal(field(PRICE_FIELD)).alias("price"),
        _decimal(field(CHANGE_FIELD)).alias("change"),
        _decimal(F.btrim(field(PERCENT_FIELD), F.lit("%"))).alias("percent_change"),
        _integer(field(VOLUME_FIELD)).alias("volume"),
        F.col("fetched_at").alias("timestamp"),
        *keep,
    )
    complete = F.col("symbol").isNotNull()
    for c in ("price", "change", "percent_change", "volume", "timestamp"):
        complete = complete & F.col(c).isNotNull()
    return ticks.where(complete)


def encode_quote_ticks(ticks: DataFrame) -> DataFrame:
    """Parsed ticks as tick-topic messages in the quote shape (``volumes`` field)."""
    fields = [
        F.col("symbol"),
        F.col("price"),
        F.col("change"),
        F.col("percent_change"),
        F.col("volume").alias("volumes"),
        F.col("timestamp"),
    ]
    return encode(ticks, "symbol", fields)
