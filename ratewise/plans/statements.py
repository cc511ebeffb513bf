"""SQL that several reference statements share."""

from __future__ import annotations

# Adds to every row how many streaks its series has opened so far, and the value that the latest one replaced.
# A row opens a streak after a missing value or a different one; a single missing value is looked through.
STREAKS_SQL = """
SELECT *, count(opening) OVER so_far AS streak_id, last_value(opening IGNORE NULLS) OVER so_far AS replaced
FROM (
  SELECT *, CASE WHEN one_back IS NULL OR {value} <> one_back
                 THEN {{'value': coalesce(one_back, two_back)}} END AS opening
  FROM (
    SELECT *, lag({value}) OVER in_order AS one_back, lag({value}, 2) OVER in_order AS two_back
    FROM ({rows}) WINDOW in_order AS (PARTITION BY {series} ORDER BY {order})
  )
) WINDOW so_far AS (PARTITION BY {series} ORDER BY {order} ROWS UNBOUNDED PRECEDING)
"""

# Percent from the replaced value to the row's own.
MOVE_SQL = "round(({value} - replaced.value) / nullif(CAST(replaced.value AS DOUBLE), 0) * 100 * 100) / 100 + 0.0"
