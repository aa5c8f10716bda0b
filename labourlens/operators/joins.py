"""Lookup joins with a checked broadcast.

Lookups (industry names, states) are small and never grow with the survey,
but a job must not assume that: the right side is broadcast only after a
bounded count proves it small; beyond the bound the planner's shuffle join
(with adaptive re-planning) takes over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the side turns out to be large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def unique_key_check(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys that occur more than once (empty when the key is unique)."""
    return df.groupBy(*key).count().where(F.col("count") > 1)


def join_lookup(df: DataFrame, lookup: DataFrame, left_on: str | Sequence[str],
                right_on: str | Sequence[str] | None = None, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a lookup by key, renaming the right key to the left name.

    The right key columns are dropped from the result, so chained lookups
    with differing key names do not collide.
    """
    left = [left_on] if isinstance(left_on, str) else list(left_on)
    right = left if right_on is None else ([right_on] if isinstance(right_on, str) else list(right_on))
    renamed = lookup
    tmp = [f"_lk_{i}" for i in range(len(right))]
    for r, t in zip(right, tmp):
        renamed = renamed.withColumnRenamed(r, t)
    renamed = bounded_broadcast(renamed, max_rows)
    cond = None
    for l, t in zip(left, tmp):
        c = df[l] == renamed[t]
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, how).drop(*tmp)
