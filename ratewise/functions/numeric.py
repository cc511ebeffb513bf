"""Numeric expressions: rounding and percent change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero.

    The value is scaled first and rounded as a whole number, so the result is
    the one a reader gets from ``round(x * 10**digits) / 10**digits`` on the
    binary double, independent of how the decimal text would round.
    """
    scale = float(10**digits)
    return F.round(_col(x).cast("double") * F.lit(scale), 0) / F.lit(scale)


def pct_change(new: Column | str, base: Column | str, digits: int | None = 2) -> Column:
    """``(new - base) / base * 100``, NULL when either side is NULL or base is 0.

    ``try_divide`` gives NULL for a zero divisor whatever the ANSI setting.
    With ``digits=None`` the value is not rounded.
    """
    n = _col(new).cast("double")
    b = _col(base).cast("double")
    raw = F.try_divide(n - b, b) * F.lit(100.0)
    return raw if digits is None else round_half_away(raw, digits)
