"""Skew-safe per-key sequence steps: the previous row and the running maximum.

A plain ``Window.partitionBy(key).orderBy(t)`` puts every row of a key in one task;
one ticker can carry a third of all ticks. These helpers cut each key's sequence into
time buckets, work inside (key, bucket) partitions, and bridge bucket borders through
a per-bucket table that has one row per (key, bucket) and is small next to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.times import truncate_wall_clock

DEFAULT_BUCKET = "minute"
_B = "_bucket"


def _bucket(df: DataFrame, ts: str, unit: str) -> Column:
    """Time bucket of column ``ts``: wall-clock truncation for timestamp_ntz, Spark's
    ``date_trunc`` for instants."""
    if isinstance(df.schema[ts].dataType, T.TimestampNTZType):
        return truncate_wall_clock(F.col(ts), unit)
    return F.date_trunc(unit, F.col(ts))


def previous_values(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: list[str],
    prefix: str = "prev_",
    bucket_unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``prefix + v`` = value ``v`` of the previous row of the same key in ``order``.

    ``order[0]`` must be a timestamp; the order must be total within a key. The first
    row of a key gets nulls.
    """
    ts = order[0]
    data = df.withColumn(_B, _bucket(df, ts, bucket_unit))
    inner = Window.partitionBy(*keys, _B).orderBy(*order)
    stepped = data.withColumns(
        {
            **{f"_lag_{v}": F.lag(v).over(inner) for v in values},
            "_first": F.row_number().over(inner) == 1,
            "_last": F.lead(F.lit(1)).over(inner).isNull(),
        }
    )
    # The bucket tails are the rows flagged last by the same window, so both branches
    # share one windowed scan and exchange; only one row per bucket moves on.
    tails = (
        stepped.where(F.col("_last"))
        .select(*keys, _B, F.struct(*values).alias("_tail"))
        .withColumn("_prev_tail", F.lag("_tail").over(Window.partitionBy(*keys).orderBy(_B)))
        .select(*keys, _B, "_prev_tail")
    )
    joined = stepped.join(tails, [*keys, _B], "left")
    out = joined.withColumns(
        {f"{prefix}{v}": F.when(F.col("_first"), F.col(f"_prev_tail.{v}")).otherwise(F.col(f"_lag_{v}")) for v in values}
    )
    return out.drop(_B, "_first", "_last", "_prev_tail", *[f"_lag_{v}" for v in values])


def last_known(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    out: str,
    wanted: Column,
    bucket_unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """The ``wanted`` rows with ``out`` = the newest non-null ``value`` of the same key at
    or before the row in ``order`` (``order[0]`` a timestamp); null if there is none."""
    data = df.withColumn(_B, _bucket(df, order[0], bucket_unit))
    inner = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    here = data.withColumn("_here", F.last(value, ignorenulls=True).over(inner)).where(wanted)
    tails = data.groupBy(*keys, _B).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_tail"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select(*keys, _B, F.last("_tail", ignorenulls=True).over(before).alias("_before"))
    return here.join(carried, [*keys, _B], "left").withColumn(out, F.coalesce("_here", "_before")).drop(_B, "_here", "_before")


def prior_maximum(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str | Column,
    out: str,
    bucket_unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out`` = the maximum of ``value`` over the earlier rows of the same key.

    Earlier means before in ``order`` (``order[0]`` a timestamp, order total within a
    key); null for the first row of a key.
    """
    ts = order[0]
    data = df.withColumn(_B, _bucket(df, ts, bucket_unit))
    inner = Window.partitionBy(*keys, _B).orderBy(*order)
    stepped = data.withColumns(
        {
            "_in_bucket": F.max(value).over(inner.rowsBetween(Window.unboundedPreceding, -1)),
            "_bucket_max": F.max(value).over(inner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
            "_first": F.row_number().over(inner) == 1,
        }
    )
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    maxima = (
        stepped.where(F.col("_first"))
        .select(*keys, _B, "_bucket_max")
        .withColumn("_before", F.max("_bucket_max").over(before))
        .select(*keys, _B, "_before")
    )
    joined = stepped.join(maxima, [*keys, _B], "left")
    return joined.withColumn(out, F.greatest("_in_bucket", "_before")).drop(_B, "_in_bucket", "_before", "_bucket_max", "_first")
