"""How text filters overlap: what each removes in every order of applying them.

Every filter has, for every part of the documents, a sorted list of the ids
that fail it.  Ids are dealt to tasks by ranges, so a union of lists is the
sum of its unions over the ranges.  Within a range two sorted lists are merged
by searching the ids of one in the other, and every union of filters comes
from a smaller one and a single further list.  All counts of the report follow
from the sizes of these unions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from labourlens.llm.common import word_blocks, written

FILTERS = "ABCDE"
REPEATED = FILTERS.index("E")
CAPITALS = bytes(range(65, 91))
MARKS = b"#$%&*|"
INNER_BYTES = bytes(range(0x80, 0xC0))  # all bytes of a UTF-8 character but its first
LISTS = ("first", "good", "toxic")
REPORT_COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
REPORT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in REPORT_COLUMNS[3:])


def text_failures(data: bytes) -> int:
    """Bit set of the filters A to D that a whole UTF-8 text fails.

    A: under 200 words; B: under half of the words distinct; C: over 3 % of
    the characters are capitals A-Z; D: holds one of ``#$%&*|``.
    """
    words, distinct = 0, set()
    for block in word_blocks(data):
        words += len(block)
        distinct.update(block)
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (words < 200, 100 * len(distinct) < 50 * words, 100 * capitals > 3 * len(data.translate(None, INNER_BYTES)),
              len(data.translate(None, MARKS)) < len(data))
    return sum(bit << i for i, bit in enumerate(failed))


def failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``id``, ``part``, ``failed`` (see :func:`text_failures`) and a 128-bit ``digest`` of every text."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() or b"" for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([text_failures(x) for x in texts], pa.int32()),
                pa.array([xxh3_128_digest(x) for x in texts], pa.binary())], ["id", "part", "failed", "digest"])

    # Rows without an id get one beyond all others, so each stays a document of its own.
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(1 << 62) + F.monotonically_increasing_id())
    return docs.select(number.alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.col(text_col).cast("binary").alias("data")) \
        .mapInArrow(judge, "id long, part string, failed int, digest binary")


def among(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of ``ids`` are in ``others``; both are sorted."""
    if not len(others):
        return np.zeros(len(ids), bool)
    return others[np.minimum(np.searchsorted(others, ids), len(others) - 1)] == ids


def merged(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Sorted union of two sorted lists."""
    new = others[~among(others, ids)]
    return np.insert(ids, np.searchsorted(ids, new), new)


def union_sizes(lists: list[np.ndarray], marked: list[np.ndarray]) -> np.ndarray:
    """For every set of lists (as bits): the size of their union and of its overlap with each marked list."""
    unions = [np.zeros(0, np.int64)]
    for bits in range(1, 1 << len(lists)):
        last = bits.bit_length() - 1
        unions.append(merged(unions[bits ^ 1 << last], lists[last]))
    return np.array([[len(u), *(among(u, m).sum() for m in marked)] for u in unions], np.int64)


def range_sizes(frame: dict[str, np.ndarray]) -> Iterator[tuple[str, int, int, int, int, int]]:
    """``part``, ``bits``, documents, and the sizes of one union, for all documents in a range of ids."""
    first, good, toxic = (np.unique(frame["id"][frame["list"] == name]) for name in LISTS)
    documents = frame["list"] == ""
    ids, parts, failed = (frame[name][documents] for name in ("id", "part", "failed"))
    for part in np.unique(parts):
        held = parts == part
        every = np.unique(ids[held])
        lists = [np.unique(ids[held & (failed >> i & 1 == 1)]) for i in range(len(FILTERS))]
        lists[REPEATED] = every[~among(every, first)]
        for bits, sizes in enumerate(union_sizes(lists, [good, toxic]).tolist()):
            yield part, bits, len(every), *sizes


def sized_unions(rows: DataFrame) -> DataFrame:
    """Sizes of the unions of all sets of filters per part, from rows sorted by id over ranges of ids."""
    names = ["part", "bits", "documents", "size", "good", "toxic"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in ("id", "list", "part", "failed")}
            held = new if held is None else {name: np.concatenate([held[name], new[name]]) for name in new}
            if not len(held["id"]):
                continue
            # The last id may go on in the next batch.
            end = np.searchsorted(held["id"], held["id"][-1])
            yield sizes({name: values[:end] for name, values in held.items()})
            held = {name: values[end:] for name, values in held.items()}
        if held is not None:
            yield sizes(held)

    def sizes(frame: dict[str, np.ndarray]) -> pa.RecordBatch:
        columns = list(zip(*range_sizes(frame))) or [[]] * len(names)
        kinds = [pa.string(), pa.int32(), *[pa.int64()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    return rows.mapInArrow(run, "part string, bits int, documents long, size long, good long, toxic long") \
        .groupBy("part", "bits").agg(*[F.sum(name).alias(name) for name in names[2:]])


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """What every filter removes at every step of every order, per part.

    Filters A to D are those of :func:`text_failures`; E fails a text that a
    smaller id of the whole table has too.  ``labels`` marks ids by
    ``quality`` and ``toxic`` of 1.

    Returns per ``part``, ``filter_order`` and ``step``: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (fails its filter, but went
    earlier), ``unique_fails`` (fails no other), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, the filter's removed
    over all orders.

    Null texts are empty and a null part is the empty string.  Rows that
    repeat an id within a part are one document, which fails A to D if any of
    them does and E if none has a new text; rows without an id are documents of
    their own, after all others.  Labels without a document count nowhere.
    """
    judged = written(failures(docs, id_col, text_col, part_col), "filter-failures")
    first = judged.groupBy("digest").agg(F.min("id").alias("id"))
    none = [F.lit("").alias("part"), F.lit(0).alias("failed")]
    marks = F.explode(F.array_compact(F.array(F.when(F.col("quality") == 1, "good"), F.when(F.col("toxic") == 1, "toxic"))))
    rows = judged.select("id", F.lit("").alias("list"), "part", "failed") \
        .union(first.select("id", F.lit("first"), *none)) \
        .union(labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), marks.alias("list"), *none))
    sizes = written(sized_unions(written(rows, "filter-lists").repartitionByRange("id").sortWithinPartitions("id")), "filter-unions")

    return sizes.groupBy("part").applyInPandas(report, REPORT)


def report(sizes: pd.DataFrame) -> pd.DataFrame:
    """The rows of one part from the sizes of its 32 unions."""
    size, good, toxic = (dict(zip(sizes["bits"], sizes[name])) for name in ("size", "good", "toxic"))
    every = (1 << len(FILTERS)) - 1
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            after = before | own
            removed = size[after] - size[before]
            rows.append((sizes["part"].iat[0], "".join(order), step, sizes["documents"].iat[0] - size[after], removed,
                         size[own] - removed, size[every] - size[every ^ own], good[after] - good[before], toxic[after] - toxic[before]))
            before = after
    table = pd.DataFrame(rows, columns=REPORT_COLUMNS[:-1])
    own = [order[step - 1] for order, step in zip(table["filter_order"], table["step"])]
    return table.assign(shapley=table.groupby(own)["removed"].transform("sum"))
