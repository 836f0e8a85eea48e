"""The raw bar zone: header CSV in year=/month=/day= folders of the ingest day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake import schemas as S
from quotelake.functions.numbers import integral_to_long
from quotelake.functions.times import iso_date, iso_timestamp_ntz

# Plain decimal text, optional sign, optional exponent, white space allowed around.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

TYPED_COLUMNS = S.STAMPED_BAR_COLUMNS


def _decimal_text(col: Column) -> Column:
    return F.when(col.rlike(_DECIMAL_TEXT), F.trim(col).try_cast("double"))


def type_raw_bars(raw: DataFrame) -> DataFrame:
    """Type the text columns of raw bar rows; empty or unparseable text becomes null.

    Volume accepts integers written with a zero fraction (123.0). Folder columns
    year, month and day become int when present.
    """
    typed = {
        "date": iso_date(F.col("date")),
        "open": _decimal_text(F.col("open")),
        "high": _decimal_text(F.col("high")),
        "low": _decimal_text(F.col("low")),
        "close": _decimal_text(F.col("close")),
        "volume": integral_to_long(F.when(F.col("volume").rlike(_DECIMAL_TEXT), F.trim("volume").try_cast(T.DecimalType(38, 10)))),
        "ingestion_time2": iso_timestamp_ntz(F.col("ingestion_time2")),
        "batch_date": iso_date(F.col("batch_date")),
    }
    for part in ("year", "month", "day"):
        if part in raw.columns:
            typed[part] = F.col(part).try_cast("int")
    return raw.withColumns(typed)


def ingest_day_filter(day: dt.date | str | None) -> Column:
    """Predicate on the folder columns for one ingest day; all days when ``day`` is None.

    Compares the zero-padded folder text, so on a folder layout the predicate prunes
    partitions before any file is opened.
    """
    if day is None:
        return F.lit(True)
    day = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    return (
        (F.col("year") == F.lit(f"{day.year:04d}"))
        & (F.col("month") == F.lit(f"{day.month:02d}"))
        & (F.col("day") == F.lit(f"{day.day:02d}"))
    )


def read_raw_bars(landed: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Raw bar rows of one ingest day (or all), typed with one fixed schema."""
    return type_raw_bars(landed.where(ingest_day_filter(day)))


# Folder columns are read as text so '05' stays '05'.
ZONE_SCHEMA = T.StructType(
    S.RAW_BAR_TEXT.fields + [T.StructField(c, T.StringType()) for c in ("year", "month", "day")]
)


def read_bar_zone(spark: SparkSession, zone: str, day: dt.date | str | None = None) -> DataFrame:
    """Read a landed bar zone (header CSV under year=/month=/day=) as text rows, with
    ``source_file``; the day filter prunes folders."""
    df = (
        spark.read.schema(ZONE_SCHEMA)
        .option("header", "true")
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .csv(zone)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )
    return df.where(ingest_day_filter(day))
