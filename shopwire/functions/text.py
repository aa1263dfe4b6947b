"""Strict text-to-value conversions and calendar days of epoch times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 64-bit integer as plain text: optional sign, then decimal digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

MS_PER_DAY = 86_400_000


def strict_bigint(s: Column) -> Column:
    """BIGINT of ``s`` when it is an optional sign and digits within 64 bits, else NULL.

    Spark's own cast trims white space and accepts fractions; this does not.
    """
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("bigint"))


def split_fields(line: Column) -> Column:
    """Comma-separated fields with trailing empty fields dropped, as Java's
    ``String.split(",")`` does (``"1,create,,"`` has two fields)."""
    return F.split(F.regexp_replace(line, ",+\\z", ""), ",", -1)


def not_blank(s: Column) -> Column:
    """True when ``s`` holds a character that is not Unicode white space."""
    return F.coalesce(s.rlike(r"[^\p{IsWhite_Space}\x{1C}-\x{1F}]"), F.lit(False))


def local_datetime(instant: Column, timezone: str) -> Column:
    """Wall-clock TIMESTAMP_NTZ of a TIMESTAMP instant in ``timezone``,
    whatever the session time zone is."""
    return F.convert_timezone(F.current_timezone(), F.lit(timezone), instant.cast("timestamp_ntz"))


# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999 UTC: times
# outside have no calendar date here and give NULL instead of an error.
MIN_MS = -62_135_596_800_000
MAX_MS = 253_402_300_799_999


def day_of_millis(ms: Column, timezone: str = "UTC") -> Column:
    """Calendar date of epoch milliseconds in ``timezone``; NULL out of range."""
    ok = ms.between(MIN_MS, MAX_MS)
    if timezone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return F.when(ok, F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int")))
    return F.when(ok, F.to_date(local_datetime(F.timestamp_millis(ms), timezone)))


def day_of_seconds(s: Column, timezone: str = "UTC") -> Column:
    """Calendar date of epoch seconds in ``timezone``; NULL out of range."""
    ok = s.between(MIN_MS // 1000, MAX_MS // 1000)
    if timezone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return F.when(ok, F.date_from_unix_date(F.floor(s / 86_400).cast("int")))
    return F.when(ok, F.to_date(local_datetime(F.timestamp_seconds(s), timezone)))


def seconds_to_timestamp(s: Column) -> Column:
    """TIMESTAMP of epoch seconds; NULL out of range."""
    return F.when(s.between(MIN_MS // 1000, MAX_MS // 1000), F.timestamp_seconds(s))


def day_of_timestamp(ts: Column, timezone: str = "UTC") -> Column:
    """Calendar date of a TIMESTAMP instant in ``timezone``."""
    return F.to_date(local_datetime(ts, timezone))


def fail_on(reason: Column, what: str) -> Column:
    """``reason`` unchanged, but a non-NULL reason fails the query; used by
    ``strict`` decoding, which refuses bad input instead of quarantining it."""
    return F.when(
        reason.isNotNull(), F.raise_error(F.concat(F.lit(f"bad {what}: "), reason))
    ).otherwise(reason)
