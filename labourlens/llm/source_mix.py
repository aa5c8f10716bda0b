"""Mixing documents of several sources to target amounts of words.

Entropy balancing: among all ways to take documents at rates of 0 to
``most`` that give each source its target words, choose the one closest, in
relative entropy, to taking every document once.  The convex dual has one
multiplier m per source and tilts the rates exponentially by the words of a
document: exp(m * words), up to ``most``.  Newton iterations find the
multipliers; each sums words and slopes over all documents, counted by source
and size.  Rates then become whole copies.  DataFrame functions only.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourlens.llm.common import WORD_PATTERN, written
from labourlens.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast

NEWTON_STEPS = 100
TOLERANCE = 1e-7
PART_ROWS = 250_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words per source: ``source``, ``source_size``, ``target``.

    Sources in code-point order, null last, get the ``weights`` in turn and
    share ``share`` times all words by them; a target stops at ``most``
    times its source's size, and the excess is shared again.  That is one
    water level: sources ordered by the level at which they fill up are full
    below it and get weight times level above.
    """
    whole = Window.partitionBy()
    filling = Window.orderBy("full_at", "turn")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("turn") - 1) % len(weights) + 1).cast("int"))
    full_before = F.coalesce(F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("turn", turn).withColumn("weight", weight) \
        .withColumn("room", most * F.col("source_size")).withColumn("full_at", F.col("room") / F.col("weight")) \
        .withColumn("level", (share * F.sum("source_size").over(whole) - full_before) / open_weight) \
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(whole)) \
        .select("source", "source_size",
                F.least("room", F.coalesce(F.col("weight") * F.col("level"), "room")).alias("target"))


def tilted_rate(tilt: Column, size: Column, most: float) -> Column:
    """How often a document of ``size`` words is taken, as a fraction."""
    return F.least(F.exp(tilt * size), F.lit(float(most)))


def balance_sources(cells: DataFrame, targets: DataFrame, most: float = 2.0) -> DataFrame:
    """The multiplier ``tilt`` of every source, beside the columns of ``targets``.

    ``cells`` counts documents by ``source`` and ``size``; ``targets`` has
    ``goal_source``, ``source_size`` and ``target``.  Newton steps on the
    logarithm of the words reached stay inside a bracket that every step
    narrows.  Sums are exact decimals, so reruns give the same multipliers.
    A source without words keeps the multiplier 0, and a target above
    ``most`` times its words takes every document ``most`` times.
    """
    by_source = F.col("source").eqNullSafe(F.col("goal_source"))
    exact = lambda x: F.sum(x.cast("decimal(38,6)")).cast("double")
    words = cells.where("size > 0").groupBy("source").agg(F.min("size").alias("least"), F.sum(F.col("count") * F.col("size")).alias("words"))
    ratio = F.col("target") / F.col("words")
    low = F.when(ratio < 1, F.log(F.greatest(ratio, F.lit(1e-300))) / F.col("least")).otherwise(0.0)
    high = F.when(ratio >= 1, F.lit(log(most)) / F.col("least")).otherwise(0.0)
    few = lambda df: df.coalesce(8)  # a row per source needs no more files
    state = written(few(targets.join(words, by_source, "left")).select(
        "goal_source", "source_size", "target", F.coalesce(low, F.lit(0.0)).alias("low"), F.coalesce(high, F.lit(0.0)).alias("high"),
        F.when(ratio >= most * (1 - TOLERANCE), high).when(F.col("target") <= 0, low).otherwise(0.0).alias("tilt")), "multipliers")

    # The number of sources never changes, so one check of it holds for all steps.
    beside = F.broadcast if state.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS else lambda df: df

    rate = tilted_rate(F.col("tilt"), F.col("size"), most)
    reached = F.col("count") * F.col("size") * rate
    names = ["goal_source", "source_size", "target", "low", "high", "tilt"]
    newton = F.col("tilt") + F.log(F.try_divide("target", "reached")) * F.try_divide("reached", "slope")
    for _ in range(NEWTON_STEPS):
        sums = cells.join(beside(state), by_source).groupBy(*names) \
            .agg(exact(reached).alias("reached"), exact(F.when(rate < most, reached * F.col("size")).otherwise(0.0)).alias("slope")) \
            .withColumn("open", (F.abs(F.col("reached") - F.col("target")) > TOLERANCE * F.col("target") + 1e-3) & (F.col("low") < F.col("high"))) \
            .withColumn("low", F.when(F.col("reached") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))) \
            .withColumn("high", F.when(F.col("reached") > F.col("target"), F.col("tilt")).otherwise(F.col("high")))
        step = F.when(~F.col("open"), F.col("tilt")).when((newton > F.col("low")) & (newton < F.col("high")), newton) \
            .otherwise((F.col("low") + F.col("high")) / 2)
        state = written(few(sums.withColumn("tilt", step).select(*names, "open")), "multipliers")
        if state.where("open").isEmpty():
            break
    return state.select("goal_source", "source_size", "target", "tilt")


def mix_sources(docs: DataFrame, targets: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", most: float = 2.0, corrections: int = 4) -> DataFrame:
    """Copies of each document so that every source gives its target words.

    ``targets`` has ``source``, ``source_size`` and ``target`` (default:
    ``source_targets``).  Returns ``id``, ``source``, ``size`` (words, null
    text: 0), ``source_size``, ``target``, ``rate``, ``copies`` and ``taken``
    (copies times size), a row per input row; repeated and null ids count as
    rows of their own, a null source is a source, documents without words are
    taken once, and an empty table gives no rows.

    Copies are a rate's whole part, plus one wherever the sum of the
    fractions along the source's documents, ordered by size, passes a whole
    number, so that rounding errors cancel.  Then up to ``corrections``
    times, the document whose size comes closest to what a source still
    misses (or has too much) gains or loses a copy.
    """
    sizes = written(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(text_col, id_col).alias("order")), "sizes")
    cells = written(sizes.groupBy("source", "size").count().coalesce(64), "size-counts")
    goals = (source_targets(sizes, most=most) if targets is None else targets) \
        .select(F.col("source").alias("goal_source"), "source_size", "target")
    goals = balance_sources(cells, goals, most)
    by_source = F.col("source").eqNullSafe(F.col("goal_source"))

    # Fractions of all larger documents of the source come from the counts, so
    # no source is sorted in one task; many documents of one size are split.
    fraction = F.col("rate") - F.floor("rate")
    larger = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    rated = written(cells.join(bounded_broadcast(goals), by_source)
                    .withColumn("rate", F.round(tilted_rate(F.col("tilt"), F.col("size"), most), 9))
                    .select(F.col("source").alias("cell_source"), F.col("size").alias("cell_size"), "rate",
                            F.coalesce(F.sum(fraction * F.col("count")).over(larger), F.lit(0.0)).alias("before"),
                            F.ceil(F.col("count") / PART_ROWS).alias("parts")), "rates")
    place = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("id", "order"))
    passed = lambda n: F.floor(F.col("before") + F.col("part") / F.col("parts") + fraction * n + 0.5)
    extra = F.least(passed(F.col("place")) - passed(F.col("place") - 1), F.lit(1))
    mixed = written(sizes.join(bounded_broadcast(rated), F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("size") == F.col("cell_size")))
                    .withColumn("part", F.pmod("order", "parts")).withColumn("place", place)
                    .select("id", "source", "size", "rate", F.struct("size", "part", "place").alias("rank"),
                            (F.floor("rate") + extra).alias("copies")), "copies")

    for _ in range(corrections):
        missing = goals.join(mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")), by_source) \
            .select("goal_source", (F.col("target") - F.col("taken")).alias("missing"))
        able = F.when(F.col("missing") > 0, F.col("copies") + 1 <= most).otherwise(F.col("copies") > 0)
        off = F.abs(F.abs("missing") - F.col("size"))
        chosen = mixed.join(bounded_broadcast(missing), by_source).where(able & (off < F.abs("missing"))) \
            .groupBy("goal_source").agg(F.min_by("rank", F.struct(off, "rank")).alias("chosen"),
                                        F.first(F.signum("missing")).cast("long").alias("change"))
        change = F.when(F.col("rank") == F.col("chosen"), F.col("change")).otherwise(0)
        mixed = written(mixed.join(bounded_broadcast(chosen), by_source, "left")
                        .select("id", "source", "size", "rate", "rank", (F.col("copies") + change).alias("copies")), "copies")
    return mixed.join(bounded_broadcast(goals), by_source) \
        .select("id", "source", "size", "source_size", "target", "rate", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     source_col: str = "source") -> DataFrame:
    """``docs`` with each row as often as ``mixed`` takes it, columns unchanged.

    Rows are matched by id, source and size; rows equal in all three are
    matched in any order, which gives the same amount of words.
    """
    key = ["mix_id", "mix_source", "mix_size"]
    nth = F.row_number().over(Window.partitionBy(*key).orderBy("mix_order"))
    # The row stays whole beside the names used here, which its columns may have too.
    left = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("mix_id"), F.col(source_col).alias("mix_source"), F.xxhash64(text_col).alias("mix_order"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("mix_size")) \
        .withColumn("mix_nth", nth)
    right = mixed.select(F.col("id").alias("mix_id"), F.col("source").alias("mix_source"),
                         F.col("size").alias("mix_size"), F.col("copies").alias("mix_order")) \
        .withColumn("mix_nth", nth).withColumnRenamed("mix_order", "mix_copies").where("mix_copies > 0").alias("m")
    same = F.lit(True)
    for name in [*key, "mix_nth"]:
        same = same & left[name].eqNullSafe(F.col(f"m.{name}"))
    return left.join(right, same).withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int")))) \
        .select("row.*")
