"""Time helpers: UTC hour, night context, bound parsing and ISO-8601 text.

Hours are computed from epoch microseconds so they never depend on the session
time zone.  Parsing and formatting go through Spark's datetime functions, which
use the session zone; :func:`vigil.session.ensure_utc` pins it to UTC.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.catalog import NIGHT_HOURS

_MICROS_PER_HOUR = 3_600_000_000
BOUND_FORMAT = "yyyy-MM-dd HH:mm:ss"
_BOUND_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def utc_hour(time: Column) -> Column:
    """Hour of day in UTC, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(time) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def is_night(hour: Column) -> Column:
    """True when the UTC hour lies in the night context (23:00 to 05:59)."""
    return hour.isin(list(NIGHT_HOURS))


def to_micros(value) -> int:
    """Epoch microseconds of a bound given as datetime or 'YYYY-MM-DD HH:MM:SS[.ffffff]' text.

    Naive datetimes and texts are read as UTC.
    """
    if isinstance(value, str):
        text = value.strip().replace("T", " ")
        fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
        value = datetime.strptime(text, fmt)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(micros: int) -> datetime:
    """The UTC datetime of epoch microseconds, free of the process's time zone."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def ts_lit(value) -> Column:
    """Timestamp literal for a bound, independent of the session time zone."""
    if isinstance(value, Column):
        return value
    return F.timestamp_micros(F.lit(to_micros(value)))


def parse_bound(text: Column) -> Column:
    """Timestamp for an exact 'YYYY-MM-DD HH:MM:SS' text naming a real UTC time, else null."""
    return F.when(
        text.rlike(_BOUND_PATTERN),
        F.try_to_timestamp(text, F.lit(BOUND_FORMAT)),
    )


def iso_text(time: Column) -> Column:
    """ISO-8601 text with a '+00:00' offset; six fraction digits only when non-zero."""
    whole = F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    body = F.when(F.unix_micros(time) % F.lit(1_000_000) == 0, whole).otherwise(fraction)
    return F.concat(body, F.lit("+00:00"))
