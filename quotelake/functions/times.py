"""Time helpers that give the same answer whatever the session time zone is."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 local date-time without zone, 0 to 6 fraction digits.
_ISO_TS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def iso_timestamp_ntz(text: Column) -> Column:
    """Strict ISO-8601 text without zone to timestamp_ntz; anything else is null."""
    return F.when(text.rlike(_ISO_TS), text.try_cast("timestamp_ntz"))


def iso_date(text: Column) -> Column:
    """Strict YYYY-MM-DD text to date; anything else is null."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def utc_wall_clock(instant: Column) -> Column:
    """An instant (timestamp) as the UTC wall clock (timestamp_ntz)."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz"))


def ntz_to_instant(wall: Column, zone: str = "UTC") -> Column:
    """A wall-clock timestamp_ntz read in ``zone`` as an instant (timestamp)."""
    return F.convert_timezone(F.lit(zone), F.current_timezone(), wall).cast("timestamp")


def local_date(instant: Column, zone: str) -> Column:
    """Calendar date of an instant in ``zone`` (e.g. the exchange's zone)."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit(zone), instant.cast("timestamp_ntz")))


def utc_micros(wall: Column) -> Column:
    """Microseconds since the epoch of a UTC wall-clock timestamp_ntz."""
    return F.unix_micros(ntz_to_instant(wall, "UTC"))


def wall_from_micros(micros: Column) -> Column:
    """The UTC wall clock (timestamp_ntz) of microseconds since the epoch."""
    return utc_wall_clock(F.timestamp_micros(micros))


def wall_clock_literal(value) -> Column:
    """A naive datetime (or ISO text) as a timestamp_ntz literal, read as written.

    Built from text so neither the Python process's zone nor the session's shifts it.
    """
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def utc_instant_literal(value) -> Column:
    """A naive UTC datetime (or ISO text) as an instant (timestamp) literal."""
    return ntz_to_instant(wall_clock_literal(value), "UTC")


_TRUNC_UNITS = ("day", "hour", "minute", "second")


def truncate_wall_clock(wall: Column, unit: str) -> Column:
    """Truncate a timestamp_ntz to the start of its day, hour, minute or second.

    Rebuilt from the value's own date-time parts, so the result stays timestamp_ntz
    and no session zone (or its daylight-saving gaps) enters.
    """
    if unit not in _TRUNC_UNITS:
        raise ValueError(f"unit must be one of {_TRUNC_UNITS}")
    depth = _TRUNC_UNITS.index(unit)
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(wall),
        F.month(wall),
        F.dayofmonth(wall),
        F.hour(wall) if depth >= 1 else zero,
        F.minute(wall) if depth >= 2 else zero,
        F.floor(F.second(wall)) if depth >= 3 else zero,
    )
