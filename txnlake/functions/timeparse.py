"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, T or space, time, up to six fraction digits,
# optional Z or +hh:mm / -hh:mm offset. \z anchors at the very end of input.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_iso_utc(text: Column) -> Column:
    """Timestamp of an ISO-8601 date-time string, UTC when it has no offset.

    Any other string (date only, digits, junk, impossible dates) gives null.
    An explicit ``Z`` is appended to offset-free text so the result never
    depends on the session time zone.
    """
    zoned = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def micros(ts: Column) -> Column:
    """Microseconds since the Unix epoch."""
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def date_parts(d: Column) -> tuple[Column, Column, Column]:
    """Zero-padded (year, month, day) strings of a date."""
    return (
        F.lpad(F.year(d).cast("string"), 4, "0"),
        F.lpad(F.month(d).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
    )
