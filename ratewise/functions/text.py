"""Text matching expressions for the series catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_ignore_case(text: Column | str, needle: Column | str) -> Column:
    """True when ``text`` lower-cased contains ``needle`` lower-cased, literally.

    No wildcard applies: ``%`` and ``_`` are plain characters.  Accents and
    white space are kept as they are.  A NULL text never matches.
    """
    return F.coalesce(F.contains(F.lower(_col(text)), F.lower(_col(needle))), F.lit(False))


def group_text(text: Column | str) -> Column:
    """Lower-cased text with leading and trailing white space removed."""
    return F.lower(F.regexp_replace(_col(text), r"^\s+|\s+$", ""))
