"""How far the sources of a language differ in their words.

Every term has a share in every source, smoothed so that unseen terms count
too.  Two sources differ by a sum over all terms, but most terms are missing
from most sources.  So each pair starts from the value that holds if no term
occurred, and only counts above zero correct it.  A term's counts, in the order
of the sources, are a path in a frequent-pattern tree; terms with the same
first counts share nodes, and a node with an ancestor corrects their pair of
sources once, times the number of terms below.

All values are whole numbers and exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourlens.llm.common import word_blocks, written

# Terms are runs of letters: A-Z, which become small, a-z and all beyond ASCII.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
HELD_TERMS = 300_000
SHARES = 1_000_000_000


def term_counts(docs: DataFrame, text_col: str = "text", group_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Partial counts ``count`` and ``docs`` per ``lang``, ``source`` and ``term``.

    Every group also has rows with a null term, whether its texts have terms or not.
    """
    names = ["lang", "source", "term", "count", "docs"]

    def rows(counts: dict, held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            n = len(found) + 1
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                pa.array([*found, None], pa.binary()).cast(pa.string()), pa.array([*found.values(), 0], pa.int64()),
                pa.array([*map(held[lang, source].__getitem__, found), 0], pa.int64())], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, size = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                found = counts[lang, source]
                size -= len(found)
                seen = set()
                for words in word_blocks((text.as_py() or b"").translate(LETTERS)):
                    found.update(words)
                    seen.update(words)
                held[lang, source].update(seen)
                size += len(found)
                if size > HELD_TERMS:
                    yield from rows(counts, held)
                    counts, held, size = defaultdict(Counter), defaultdict(Counter), 0
        yield from rows(counts, held)

    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (group_col, source_col)],
                       F.col(text_col).cast("binary").alias("data")) \
        .mapInArrow(count, "lang string, source string, term string, count long, docs long")


def share(count: Column, total: Column, kept: Column) -> Column:
    """A term's smoothed share of all counts, in billionths, at least 1."""
    wide = "decimal(20,0)"  # a billion times a large count is beyond 64 bits
    return F.call_function("div", F.lit(SHARES).cast("decimal(10,0)") * (count + 2).cast(wide), (total + 2 * kept).cast(wide)) + 1


def gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def tree_corrections(paths: DataFrame) -> DataFrame:
    """Corrections ``value`` of pairs ``source``, ``other`` that terms of both make necessary.

    ``paths`` has ``lang`` and ``items``, an array of ``source``, ``p`` and
    ``p0`` (the share if the count were zero) in the order of the sources.
    Each batch of terms becomes a tree, held as arrays of nodes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield corrections(batch.column("lang"), batch.column("items"))

    return paths.select("lang", "items").mapInArrow(run, "lang string, source string, other string, value long") \
        .groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def corrections(langs: pa.Array, paths: pa.ListArray) -> pa.RecordBatch:
    sizes = np.diff(paths.offsets.to_numpy())
    starts = paths.offsets.to_numpy()[:-1] - paths.offsets[0].as_py()
    items = paths.flatten()
    sources = items.field("source").dictionary_encode()
    code, p, p0 = sources.indices.to_numpy(), items.field("p").to_numpy(), items.field("p0").to_numpy()
    langs = langs.dictionary_encode()
    # A language's root, then one level after the other: equal items below one node share a node.
    item = np.unique(np.stack([code, p, p0]), axis=1, return_inverse=True)[1].reshape(-1)
    node = langs.indices.to_numpy().astype(np.int64)
    parent, at, times = [np.full(len(langs.dictionary), -1)], [np.full(len(langs.dictionary), -1)], [np.zeros(len(langs.dictionary), np.int64)]
    total = len(langs.dictionary)
    for level in range(sizes.max(initial=0)):
        deep = np.flatnonzero(sizes > level)
        place = starts[deep] + level
        keys, example, which, count = np.unique(node[deep] * (len(item) + 1) + item[place], return_index=True, return_inverse=True, return_counts=True)
        parent.append(node[deep][example])
        at.append(place[example])
        times.append(count)
        node[deep] = total + which
        total += len(keys)
    parent, at, times = map(np.concatenate, (parent, at, times))
    root = np.arange(total)
    for i in range(sizes.max(initial=0)):
        root = np.where(parent[root] >= 0, parent[root], root)
    # Every node with each of its ancestors, nearest first.
    pairs, values = [], []
    nodes = np.flatnonzero(parent >= 0)
    above = parent[nodes]
    while (further := parent[above] >= 0).any():
        nodes, above = nodes[further], above[further]
        a, b = at[nodes], at[above]
        value = times[nodes] * (gaps(p[a], p[b]) - gaps(p[a], p0[b]) - gaps(p0[a], p[b]) + gaps(p0[a], p0[b]))
        key, which = np.unique((root[nodes] * len(sources.dictionary) + code[a]) * len(sources.dictionary) + code[b], return_inverse=True)
        sums = np.zeros(len(key), np.int64)
        np.add.at(sums, which, value)
        pairs.append(key)
        values.append(sums)
        above = parent[above]
    pair = np.concatenate([np.zeros(0, np.int64), *pairs])
    lang, pair = np.divmod(pair, len(sources.dictionary) ** 2)
    source, other = np.divmod(pair, len(sources.dictionary))
    return pa.RecordBatch.from_arrays([
        langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), sources.dictionary.take(pa.array(other)),
        pa.array(np.concatenate([np.zeros(0, np.int64), *values]))], ["lang", "source", "other", "value"])


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    A language keeps the terms that at least ``min_docs`` of its documents
    have.  A term's share ``p`` in a group is 1 + 10^9 (count + 2) / (N + 2V)
    rounded down, with the group's counts N of all V kept terms, and shares
    differ by (p - q)^2 / (p + q) rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` sums the differences from each other source of the language
    over all kept terms; part ``term`` has the ``top_terms`` terms that are
    more frequent in the source than in the whole language.  Equal values are
    ranked by item.

    Null texts, languages and sources are empty strings; repeated rows count
    each; a language without kept terms has distances of 0; an empty table
    gives no rows.  The sources of one language are held together, as their
    pairs are the result.
    """
    # One shuffle: all counts of a term in a language meet in one task.
    summed = term_counts(docs, text_col, lang_col, source_col).repartition("lang", "term") \
        .groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    terms = written(summed.groupBy("lang", "term")
                    .agg(F.sum("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("source", "count"))).alias("items"))
                    .where((F.col("docs") >= min_docs) | F.col("term").isNull()).drop("docs"), "kept-terms")
    counts = terms.select("lang", "term", F.explode("items").alias("item")).select("lang", "term", "item.*")
    groups = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    totals = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.map_from_entries(F.collect_list(F.struct("source", "total"))).alias("totals")) \
        .join(terms.groupBy(F.col("lang").alias("of")).agg(F.count("term").alias("kept")), F.col("lang") == F.col("of")).drop("of")
    totals = written(totals, "term-totals")

    known = terms.where("term IS NOT NULL").join(totals, "lang")
    kept = F.col("kept")
    paths = written(known.select(
        "lang", "term", share(F.aggregate("items", F.lit(0).cast("long"), lambda n, x: n + x["count"]), F.col("lang_total"), kept).alias("q"),
        F.transform("items", lambda x: F.struct(
            x["source"].alias("source"), share(x["count"], F.col("totals")[x["source"]], kept).alias("p"),
            share(F.lit(0), F.col("totals")[x["source"]], kept).alias("p0"))).alias("items")), "term-paths")
    items = paths.select("lang", "term", "q", F.explode("items").alias("item")).select("lang", "term", "q", "item.*")

    # Every source with each other one: all terms missing, then terms of one of them, then of both.
    sources = totals.select("lang", "kept", F.explode("totals").alias("source", "total"), "totals") \
        .select("lang", "source", "kept", "total", F.explode("totals").alias("other", "other_total")).where("source <> other")
    zero = [F.when(kept > 0, share(F.lit(0), F.col(name), F.greatest(kept, F.lit(1)))) for name in ("total", "other_total")]
    sources = sources.select("lang", "source", "other", "kept", zero[0].alias("p0"), zero[1].alias("q0"))
    missing = sources.select("lang", "source", "other", F.coalesce(kept * gap(F.col("p0"), F.col("q0")), F.lit(0)).alias("value"))
    alone = items.groupBy("lang", "source", "p").agg(F.count("*").alias("n")).join(sources, ["lang", "source"]) \
        .groupBy("lang", "source", "other").agg(F.sum(F.col("n") * (gap(F.col("p"), F.col("q0")) - gap(F.col("p0"), F.col("q0")))).alias("value"))
    both = tree_corrections(paths)

    def turned(df: DataFrame) -> DataFrame:
        return df.union(df.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))

    pairs = missing.union(turned(alone.union(both))).groupBy("lang", "source", "other").agg(F.sum("value").alias("value")) \
        .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    apart = items.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                        gap(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(apart.withColumn("rank", rank).where(F.col("rank") <= top_terms))
