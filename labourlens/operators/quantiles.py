"""Exact interpolated quantiles without sending a group to one task.

The exact quantile at probability p is the value at position
1 + (n - 1)p of the sorted values, interpolated between the two
neighbouring ranks (the R and DuckDB ``quantile_cont`` definition).

Values are first reduced to distinct (group, value, count) rows, and one
small job counts the distinct values of each group.

* A group with at most ``max_distinct`` distinct values uses Spark's exact
  ``percentile`` with the counts as frequencies: its buffer holds one
  entry per distinct value, so its size is bounded by ``max_distinct``
  whatever the number of rows.
* A larger group is ranked in parallel instead of in one buffer:
  approximate per-group boundaries split its values into buckets, each a
  bounded slice handled by its own task (the bucket count grows with the
  largest group, about ``values_per_bucket`` distinct values each); bucket
  totals (a small table) give each bucket's rank offset and show which
  buckets hold the two ranks around a position.  Only the values of those
  buckets are shuffled: a running sum inside the bucket gives every value
  its cumulative rank, and the rows holding the two ranks are interpolated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


MAX_DISTINCT = 100_000
VALUES_PER_BUCKET = 1_000_000
# Bucket boundaries of all large groups together that are broadcast at most.
BROADCAST_MAX_BOUNDS = 1_000_000


def exact_quantiles(df: DataFrame, value: str, groups: Sequence[str], probs: Sequence[float],
                    buckets: int = 32, names: Sequence[str] | None = None,
                    max_distinct: int = MAX_DISTINCT) -> DataFrame:
    """One row per group with one column per probability (null when the
    group has no non-null value)."""
    g = list(groups)
    vals = df.select(*g, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = vals.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c"))
    return quantiles_from_counts(counts, g, probs, buckets, names, max_distinct)


def quantiles_from_counts(counts: DataFrame, groups: Sequence[str], probs: Sequence[float], buckets: int = 32,
                          names: Sequence[str] | None = None, max_distinct: int = MAX_DISTINCT) -> DataFrame:
    """Exact quantiles from distinct (groups..., ``_v``, ``_c``) count rows
    with non-null values."""
    g = list(groups)
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    sizes = counts.groupBy(*g).agg(F.count(F.lit(1)).alias("_d")).where(F.col("_d") > max_distinct)
    large = sizes.select(*g)
    widest, n_large = sizes.agg(F.max("_d"), F.count(F.lit(1))).first()
    if n_large:
        buckets = max(buckets, -(-widest // VALUES_PER_BUCKET))
    few = n_large * buckets <= BROADCAST_MAX_BOUNDS
    ranked = _ranked_quantiles(_semi(counts, large, g, few), g, probs, buckets, names, few) if n_large else None
    if ranked is not None and not g:
        return ranked  # the one global group is large
    small = counts if not n_large else _anti(counts, large, g, n_large <= 10_000)
    q = F.percentile("_v", [float(p) for p in probs], F.col("_c"))
    out = small.groupBy(*g).agg(q.alias("_q")).select(*g, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    return out if ranked is None else out.unionByName(ranked)


def weighted_quantile(df: DataFrame, value: str, weight: str, groups: Sequence[str], prob: str = "0.5",
                      ranges: int = 256, name: str = "quantile") -> DataFrame:
    """Per group the smallest value up to which it holds at least ``prob`` of its weight.

    Weights are summed as decimals with six places, so a group that is cut
    exactly at ``prob`` gives the same value on every run.  Rows are reduced
    to distinct values, which approximate boundaries deal into ``ranges``.
    Running sums over the ranges show which one holds the quantile, and only
    its values are sorted.  Rows need a value and a positive weight.
    """
    g = list(groups)
    cells = df.groupBy(*g, F.col(value).alias("_v")).agg(F.sum(F.col(weight).cast("decimal(22,6)")).cast("decimal(30,6)").alias("_w"))
    cuts = [i / ranges for i in range(1, ranges)]
    bounds = cells.groupBy(*g).agg(F.percentile_approx("_v", cuts, 10 * ranges).alias("_bounds"))
    cells = _join_on(cells, bounds, g).withColumn("_range", F.size(F.filter("_bounds", lambda b: b < F.col("_v")))).drop("_bounds")
    upto = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    half = F.sum("_rw").over(Window.partitionBy(*g)).cast("decimal(30,6)") * F.lit(prob).cast("decimal(4,3)")
    found = cells.groupBy(*g, "_range").agg(F.sum("_w").alias("_rw")) \
        .withColumns({"_before": F.sum("_rw").over(upto) - F.col("_rw"), "_half": half}) \
        .where((F.col("_before") < F.col("_half")) & (F.col("_half") <= F.col("_before") + F.col("_rw"))).drop("_rw")
    inside = Window.partitionBy(*g).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    return _join_on(cells, found, [*g, "_range"]).withColumn("_sum", F.col("_before") + F.sum("_w").over(inside)) \
        .where(F.col("_sum") >= F.col("_half")).groupBy(*g).agg(F.min("_v").alias(name))


def _semi(df: DataFrame, keys: DataFrame, g: list[str], small_keys: bool) -> DataFrame:
    return _join_on(df, keys.withColumn("_hit", F.lit(True)), g, small_keys).drop("_hit") if g else df


def _anti(df: DataFrame, keys: DataFrame, g: list[str], small_keys: bool) -> DataFrame:
    if not g:
        return df.where(F.lit(False))
    tmp = {k: f"_r_{i}" for i, k in enumerate(g)}
    r = keys.select(*[F.col(k).alias(tmp[k]) for k in g])
    cond = None
    for k in g:
        c = df[k].eqNullSafe(r[tmp[k]])
        cond = c if cond is None else cond & c
    # The keys were counted before: broadcast them only when few.
    return df.join(F.broadcast(r) if small_keys else r, cond, "left_anti")


def _ranked_quantiles(counts: DataFrame, g: list[str], probs: Sequence[float], buckets: int,
                      names: list[str], few: bool) -> DataFrame:
    """Quantiles of large groups from bucketed cumulative ranks.

    ``few`` says that the boundaries of all groups were counted and are small
    enough to broadcast; the wanted buckets are fewer still.
    """
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*g).agg(F.percentile_approx("_v", cuts, 10 * buckets).alias("_bounds"))
    counts = _join_on(counts, bounds, g, few)
    counts = counts.withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col("_v")))).drop("_bounds")
    totals = counts.groupBy(*g, "_bucket").agg(F.sum("_c").alias("_bt"))
    wg = Window.partitionBy(*g)
    totals = totals.withColumn("_off", F.sum("_bt").over(wg.orderBy("_bucket")) - F.col("_bt")) \
        .withColumn("_n", F.sum("_bt").over(wg))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])

    def position(p: Column) -> Column:
        return F.lit(1.0) + (F.col("_n") - 1) * p

    def in_bucket(rank: Column) -> Column:
        return (F.col("_off") < rank) & (rank <= F.col("_off") + F.col("_bt"))

    wanted = totals.where(F.exists(probs_arr, lambda p: in_bucket(F.floor(position(p))) | in_bucket(F.ceil(position(p))))).drop("_bt")
    ranked = _join_on(counts, wanted, g + ["_bucket"], few)
    local = Window.partitionBy(*g, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("_cum", F.col("_off") + F.sum("_c").over(local))
    idx = F.posexplode(probs_arr)
    exploded = ranked.select(*g, "_v", "_c", "_cum", "_n", idx.alias("_i", "_p"))
    pos = position(F.col("_p"))
    lo, hi = F.floor(pos), F.ceil(pos)
    start = F.col("_cum") - F.col("_c")
    hit_lo = (start < lo) & (lo <= F.col("_cum"))
    hit_hi = (start < hi) & (hi <= F.col("_cum"))
    picked = exploded.where(hit_lo | hit_hi).groupBy(*g, "_i").agg(
        F.max(F.when(hit_lo, F.col("_v"))).alias("_lo"), F.max(F.when(hit_hi, F.col("_v"))).alias("_hi"),
        F.first(pos - lo).alias("_frac"))
    picked = picked.withColumn("_q", F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo")))
    return picked.groupBy(*g).pivot("_i", list(range(len(probs)))).agg(F.first("_q")) \
        .select(*g, *[F.col(str(i)).alias(n) for i, n in enumerate(names)])


def _join_on(left: DataFrame, right: DataFrame, keys: list[str], small_right: bool = False) -> DataFrame:
    """Null-safe equi-join on ``keys`` keeping the left key columns.

    ``small_right`` broadcasts the right side; the caller has counted it.
    """
    if not keys:
        return _join_no_keys(left, right)
    tmp = {k: f"_r_{i}" for i, k in enumerate(keys)}
    r = right.select(*[F.col(k).alias(tmp[k]) for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[tmp[k]])
        cond = c if cond is None else cond & c
    return left.join(F.broadcast(r) if small_right else r, cond, "inner").drop(*tmp.values())


def _join_no_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach a one-row table to every row (an equi-join on a constant)."""
    l = left.withColumn("_one", F.lit(1))
    r = right.withColumn("_one", F.lit(1))
    return l.join(F.broadcast(r), "_one", "inner").drop("_one")
