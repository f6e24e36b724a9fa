"""Date and time expressions for reports and audits."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss followed by Z, a +hh:mm or -hh:mm offset, or nothing.
_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?$"
_LEADING_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def date_cutoff(as_of=None) -> Column:
    """The report date as a DATE column; ``None`` means today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def as_date(value) -> dt.date:
    """A Python date from a date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def wall_clock(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal holding the wall-clock value as written.

    Built from text, so neither the Python process's nor the session's time
    zone shifts it.
    """
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(day: dt.date) -> Column:
    """Midnight at the start of ``day`` as a TIMESTAMP_NTZ literal.

    Comparing a timestamp column with this literal (instead of comparing its
    calendar date) keeps the predicate pushable to the Parquet scan.
    """
    return wall_clock(dt.datetime.combine(day, dt.time()))


def hour_start(ts: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to the hour, computed on the wall clock (no time zone)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def creation_date(text: Column) -> Column:
    """Calendar date written at the start of an ISO-8601 text.

    Any time or offset after the date is ignored; text that does not start
    with a valid ``yyyy-MM-dd`` gives NULL.
    """
    return F.when(text.rlike(_LEADING_DATE), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def text_instant(text: Column) -> Column:
    """Instant of an ISO-8601 text with a Z or +hh:mm offset, or none (UTC).

    Other text, including impossible dates, gives NULL.
    """
    zoned = F.when(text.rlike(r"T[0-9]{2}:[0-9]{2}:[0-9]{2}$"), F.concat(text, F.lit("Z"))).otherwise(text)
    return F.when(text.rlike(_INSTANT_TEXT), F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
