"""Column expressions shared by the operators. All are built-in Spark functions."""

from quotelake.functions.numbers import has_fraction, integral_to_long, nan_to_null
from quotelake.functions.text import normalize_symbol, trim_upper, utf8_or_null
from quotelake.functions.times import (
    iso_date,
    iso_timestamp_ntz,
    local_date,
    ntz_to_instant,
    utc_wall_clock,
)

__all__ = [
    "has_fraction",
    "integral_to_long",
    "iso_date",
    "iso_timestamp_ntz",
    "local_date",
    "nan_to_null",
    "normalize_symbol",
    "ntz_to_instant",
    "trim_upper",
    "utc_wall_clock",
    "utf8_or_null",
]
