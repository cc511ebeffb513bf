"""Column expressions shared by every job."""

from ratewise.functions.numeric import pct_change, round_half_away
from ratewise.functions.temporal import (
    FIXED_OFFSET_MINUTES,
    local_date,
    parse_instant,
    strict_date,
)
from ratewise.functions.text import contains_ignore_case, group_text

__all__ = [
    "FIXED_OFFSET_MINUTES",
    "contains_ignore_case",
    "group_text",
    "local_date",
    "parse_instant",
    "pct_change",
    "round_half_away",
    "strict_date",
]
