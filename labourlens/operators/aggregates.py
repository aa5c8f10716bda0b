"""Grouped counts, sums, unweighted and survey-weighted rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import ColumnOrName, col


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key; a null key is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_if(test: Column) -> Column:
    """Rows where ``test`` holds (null counts as false)."""
    return F.count_if(F.coalesce(test, F.lit(False)))


def weighted_share(test: Column, weight: ColumnOrName) -> Column:
    """Σw·[test] / Σw over rows with a non-null weight; null when Σw is 0.

    Rows whose test is null count in the denominator only.  Scaling every
    weight by a constant leaves the share unchanged.
    """
    w = col(weight).cast("double")
    num = F.sum(F.when(F.coalesce(test, F.lit(False)), w).otherwise(F.when(w.isNotNull(), F.lit(0.0))))
    return F.try_divide(num, F.sum(w))


def weighted_mean(x: ColumnOrName, weight: ColumnOrName, propagate_nulls: bool = False) -> Column:
    """Σwx / Σw over rows where both are present.  With ``propagate_nulls``
    any missing value or weight in the group makes the mean null."""
    xv, w = col(x).cast("double"), col(weight).cast("double")
    both = xv.isNotNull() & w.isNotNull()
    mean = F.try_divide(F.sum(F.when(both, xv * w)), F.sum(F.when(both, w)))
    if propagate_nulls:
        return F.when(F.count_if(~both) == 0, mean)
    return mean


def unemployment_rate(employed: Column, weight: ColumnOrName) -> Column:
    """One minus the weighted employed share."""
    share = weighted_mean(employed.cast("double"), weight)
    return F.lit(1.0) - share


def rate_columns(employed: Column, prefix: str = "num") -> list[Column]:
    """Unweighted employable / employed / unemployed counts and their rate."""
    n = F.count(F.lit(1))
    e = count_if(employed)
    return [n.alias(f"{prefix}_employable"), e.alias(f"{prefix}_employed"),
            (n - e).alias(f"{prefix}_unemployed"),
            F.try_divide((n - e).cast("double"), n.cast("double")).alias("percent_unemployed")]
