"""Table profiles: per-column summaries, data dictionaries and grouped
summary statistics.

Every statistic comes from one checkpointed table of distinct
(column, value) counts, so the input is scanned once whatever the number
of columns and statistics, and later steps work on distinct values only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import bounded_broadcast
from .quantiles import quantiles_from_counts


def long_values(df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """(groups..., ``_position``, column, value) rows with every value as
    double; ``_position`` is the column's place in ``columns``."""
    values = F.posexplode(F.array(*[F.col(c).cast("double") for c in columns])).alias("_position", "value")
    return df.select(*groups, values).select(*groups, "_position", _name_at(columns).alias("column"), "value")


def _name_at(columns: Sequence[str]) -> Column:
    return F.array(*[F.lit(c) for c in columns])[F.col("_position")]


def value_counts(df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """Distinct (groups..., column, ``_v``, ``_c``) rows, nulls included as a
    value, checkpointed to the session's checkpoint folder.

    Every profile statistic follows from this table, so the input is read
    once however many statistics and columns are asked for; the table
    holds one row per distinct value, reduced map-side before the shuffle.
    """
    from ..session import checkpoint_root
    checkpoint_root(df.sparkSession)
    long = long_values(df, columns, groups)
    # Grouped by position, so that names aren't shuffled with every value.
    counts = long.groupBy(*groups, "_position", F.col("value").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    return counts.select(*groups, _name_at(columns).alias("column"), "_v", "_c").checkpoint(eager=True)


def _stats(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n, nulls, min, max, mean, sample sd and distinct count per key from
    value counts (the spread is summed around each key's mean)."""
    vals = counts.where(F.col("_v").isNotNull())
    first = counts.groupBy(*keys).agg(
        F.sum(F.when(F.col("_v").isNotNull(), F.col("_c")).otherwise(0)).alias("n"),
        F.sum(F.when(F.col("_v").isNull(), F.col("_c")).otherwise(0)).alias("nulls"),
        F.min("_v").alias("min"), F.max("_v").alias("max"),
        F.try_divide(F.sum(F.col("_v") * F.col("_c")), F.sum(F.when(F.col("_v").isNotNull(), F.col("_c")))).alias("mean"),
        F.count("_v").alias("n_distinct"))
    tmp = {k: f"_k_{i}" for i, k in enumerate(keys)}
    means = first.select(*[F.col(k).alias(tmp[k]) for k in keys], F.col("mean").alias("_mean"))
    cond = None
    for k in keys:
        c = vals[k].eqNullSafe(means[tmp[k]])
        cond = c if cond is None else cond & c
    # One mean per key: a column list (or columns by group) that is usually
    # tiny, but groups are the caller's, so the size is checked.
    spread = vals.join(bounded_broadcast(means), cond, "inner").groupBy(*keys).agg(
        F.sum(F.col("_c") * (F.col("_v") - F.col("_mean")) ** 2).alias("_ss"))
    spread = spread.select(*[F.col(k).alias(tmp[k]) for k in keys], "_ss")
    cond = None
    for k in keys:
        c = first[k].eqNullSafe(spread[tmp[k]])
        cond = c if cond is None else cond & c
    out = first.join(spread, cond, "left").drop(*tmp.values())
    return out.withColumn("sd", F.when(F.col("n") > 1, F.sqrt(F.col("_ss") / (F.col("n") - 1)))).drop("_ss")


def profile_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: min, q1, median, mean, q3, max (as double) and nulls."""
    cols = list(columns or df.columns)
    counts = value_counts(df, cols)
    stats = _stats(counts, ["column"])
    q = quantiles_from_counts(counts.where(F.col("_v").isNotNull()), ["column"], [0.25, 0.5, 0.75],
                              names=["q1", "median", "q3"])
    out = stats.join(q, "column", "left")
    return out.select("column", "min", "q1", "median", "mean", "q3", "max", F.col("nulls").cast("bigint"))


def profile_variables(df: DataFrame, layout: Sequence[tuple[str, str, str | None]]) -> DataFrame:
    """Data dictionary: position, column, type, label, distinct and null
    counts, range, mean and sample standard deviation.

    ``layout`` lists (column, type name, label) in order.
    """
    cols = [c for c, _, _ in layout]
    spark = df.sparkSession
    meta = spark.createDataFrame([(i + 1, c, t, lab) for i, (c, t, lab) in enumerate(layout)],
                                 "position int, column string, type string, label string")
    stats = _stats(value_counts(df, cols), ["column"])
    # One row per profiled column, so at most len(layout) rows.
    out = meta.join(F.broadcast(stats), "column", "left")
    return out.select("position", "column", "type", "label",
                      F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
                      F.col("nulls").cast("bigint"), "min", "max", "mean", "sd")


def profile_statistics(df: DataFrame, variables: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per group and variable: n, mean, sample sd, min, p25, p75, max."""
    counts = value_counts(df, variables, by)
    keys = list(by) + ["column"]
    stats = _stats(counts, keys)
    q = quantiles_from_counts(counts.where(F.col("_v").isNotNull()), keys, [0.25, 0.75], names=["p25", "p75"])
    tmp = {k: f"_q{i}" for i, k in enumerate(keys)}
    qr = q.select(*[F.col(k).alias(tmp[k]) for k in keys], "p25", "p75")
    cond = None
    for k in keys:
        c = stats[k].eqNullSafe(qr[tmp[k]])
        cond = c if cond is None else cond & c
    out = stats.join(qr, cond, "left").drop(*tmp.values())
    return out.select(*by, F.col("column").alias("variable"), "n", "mean", "sd", "min", "p25", "p75", "max")
