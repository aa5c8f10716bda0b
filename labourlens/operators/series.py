"""Series windows over entity-by-month tables.

These windows run on already aggregated series (one row per entity and
month), so a window partition holds one entity's months.  Totals that
belong on person rows are computed with ``groupBy`` and joined back, since
a window over person rows would send a whole large group to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_value(value: str, partition: Sequence[str], order: str):
    return F.lag(value).over(Window.partitionBy(*partition).orderBy(order))


def lag_difference(df: DataFrame, value: str, partition: Sequence[str], order: str,
                   name: str) -> DataFrame:
    """``value`` minus its previous observed value; null for the first row."""
    return df.withColumn(name, F.col(value) - previous_value(value, partition, order))


def percent_change(df: DataFrame, value: str, partition: Sequence[str], order: str,
                   name: str = "percent_change") -> DataFrame:
    """Relative change from the previous observed row as a fraction.

    The first row of an entity is 0; a zero previous value gives null.
    """
    prev = previous_value(value, partition, order)
    change = F.when(prev.isNull(), F.lit(0.0)).otherwise(
        F.try_divide((F.col(value) - prev).cast("double"), prev.cast("double")))
    return df.withColumn(name, change)


def group_mean(df: DataFrame, keys: Sequence[str], name: str, value: str) -> DataFrame:
    """Put the group's mean of ``value`` (nulls skipped) on every row, the
    same way as :func:`group_total`."""
    return group_total(df, keys, name, value, mean=True)


def group_total(df: DataFrame, keys: Sequence[str], name: str,
                value: str | None = None, mean: bool = False) -> DataFrame:
    """Put the group's row count (or sum of ``value``, or its mean with
    ``mean``) on every row.

    Aggregates with a map-side partial and joins back on a null-safe key,
    instead of a window that would put each group in one task.
    """
    agg = F.count(F.lit(1)) if value is None else (F.avg(value) if mean else F.sum(value))
    tmp = [f"_gk_{i}" for i in range(len(keys))]
    # One row per group.  Adaptive execution measures this side after its
    # shuffle and turns the join into a broadcast when it is small, so person
    # rows of a large group never meet in one task; beyond the threshold it
    # splits skewed partitions.  Counting it first would recompute the input.
    totals = df.groupBy(*[F.col(k).alias(t) for k, t in zip(keys, tmp)]).agg(agg.alias(name))
    cond = None
    for k, t in zip(keys, tmp):
        c = df[k].eqNullSafe(totals[t])
        cond = c if cond is None else cond & c
    return df.join(totals, cond, "left").drop(*tmp)
