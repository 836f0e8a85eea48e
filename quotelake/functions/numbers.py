"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; other values, including infinities, pass."""
    return F.when(~F.isnan(col), col)


def integral_to_long(col: Column) -> Column:
    """A number with no fraction as bigint (123.0 gives 123); otherwise null."""
    return F.when(~F.isnan(col) & (col == F.floor(col)), col.try_cast("bigint"))


def has_fraction(col: Column) -> Column:
    """True when a non-null, non-NaN number has a nonzero fraction."""
    return col.isNotNull() & ~F.isnan(col) & (col != F.floor(col))
