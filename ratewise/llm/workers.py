"""What a Python worker keeps from one task to the next.

Spark gives a worker tasks of several operators in turn.  Encoders remember
many words, so only the one in use is kept.
"""

from __future__ import annotations

from collections.abc import Callable

_kept: dict = {}


def kept_between_tasks[Source, Tool](make: Callable[[Source], Tool], source: Source) -> Tool:
    """``make(source)``, made once as long as no other operator works in between."""
    key = (make.__module__, make.__qualname__, source)
    if key not in _kept:
        drop_kept()
        _kept[key] = make(source)
    return _kept[key]


def drop_kept() -> None:
    """Free what other operators left."""
    _kept.clear()
