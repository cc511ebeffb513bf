"""Join helpers: broadcast only behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have to be shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def small_enough_to_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """Say whether ``df`` has at most ``max_rows`` rows.

    The check is a distributed ``limit(max_rows + 1).count()``: it stops as
    soon as the bound is passed, and only one number reaches the driver.
    Meant for small dimension-like inputs, whose plan is cheap to run twice.
    """
    return df, df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join with ``small`` broadcast when its measured size allows, else a shuffle join.

    Beyond the bound the join is left to the planner (sort-merge with
    adaptive skew splitting).
    """
    checked, fits = small_enough_to_broadcast(small, max_rows)
    return big.join(F.broadcast(checked) if fits else checked, on, how)
