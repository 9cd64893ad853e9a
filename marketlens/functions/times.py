"""Parsing of catalogue and book times into epoch seconds and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 UTC date-time with an optional fraction, a strict date-time, and a bare date.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"
ISO_STRICT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DIGITS = r"^[0-9]+\z"
LAST_SECOND = 9_000_000_000_000  # timestamps end a little later


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` text as UTC, whatever the session zone; NULL if invalid."""
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")),
                              F.lit("yyyy-MM-dd'T'HH:mm:ssxxx"))


def iso_to_timestamp(c: Column | str) -> Column:
    """Timestamp of an ISO UTC date-time (fraction dropped) or a bare date at midnight."""
    c = _col(c)
    return (F.when(c.rlike(ISO_DATETIME), _utc(F.substring(c, 1, 19)))
             .when(c.rlike(ISO_DATE), _utc(F.concat(c, F.lit("T00:00:00")))))


def iso_to_epoch(c: Column | str, granularity_s: int = 1) -> Column:
    """Epoch seconds of ``iso_to_timestamp``; NULL for anything unparsable.

    ``granularity_s`` truncates to a multiple of that many seconds.
    """
    secs = F.unix_seconds(iso_to_timestamp(c))
    if granularity_s != 1:
        secs = (F.floor(secs / F.lit(granularity_s)) * F.lit(granularity_s)).cast("bigint")
    return secs


def strict_iso_timestamp(c: Column | str) -> Column:
    """Timestamp of text that is exactly ``YYYY-MM-DDTHH:MM:SSZ`` and a real date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_STRICT), _utc(F.substring(c, 1, 19)))


def seconds_to_timestamp(c: Column | str) -> Column:
    """Timestamp of epoch seconds; NULL where no timestamp can hold them."""
    c = _col(c)
    return F.when(F.abs(c) <= LAST_SECOND, F.timestamp_seconds(F.least(c, F.lit(LAST_SECOND))))


def book_date(c: Column | str) -> Column:
    """UTC date of epoch seconds; the last date for times beyond all timestamps."""
    c = _col(c)
    last = F.lit(253_402_300_799)  # 9999-12-31
    return F.when(c.isNotNull(), F.date_from_unix_date(F.floor(F.least(c, last) / 86_400).cast("int")))
