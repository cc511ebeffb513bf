"""Instants, local business dates and strictly typed calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business dates are taken at a fixed offset of -03:00 (not a named zone,
# whose history differs in some years).
FIXED_OFFSET_MINUTES = -180

# An ISO-8601 date-time with seconds, an optional fraction and a zone
# designator: Z or +hh:mm / -hh:mm.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """UTC instant of an ISO-8601 date-time text, NULL when it is not one.

    The shape is checked with a pattern, then Spark's own ISO reader
    (``try_cast`` to timestamp) checks the calendar, so impossible dates such
    as February 30th give NULL, as do texts without seconds or without a
    zone.  The zone is always explicit, so the value does not depend on the
    session time zone.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))


def local_date(instant: Column | str, offset_minutes: int = FIXED_OFFSET_MINUTES) -> Column:
    """Calendar date of an instant at a fixed UTC offset.

    Computed from epoch microseconds, so the session time zone plays no part:
    with -03:00, 02:59:59Z belongs to the previous day and 03:00:00Z to the
    same day.
    """
    micros = F.unix_micros(_col(instant)) + F.lit(offset_minutes * 60 * 1_000_000)
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def strict_date(text: Column | str, what: str = "fecha") -> Column:
    """``yyyy-MM-dd`` text to a date; NULL stays NULL, anything malformed fails the job."""
    t = _col(text)
    parsed = F.try_to_date(t, "yyyy-MM-dd")
    failure = F.raise_error(F.concat(F.lit(f"malformed {what}: "), t))
    return F.when(t.isNull(), F.lit(None).cast("date")).otherwise(F.coalesce(parsed, failure))
