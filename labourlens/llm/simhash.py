"""Near-duplicate groups of documents by SimHash.

A document's 64-bit fingerprint holds, per bit, the majority over the
hashes of its word shingles.  Documents whose fingerprints differ in few
bits are linked, and groups are the connected documents.

Links come from a self-join of a binary trie of the distinct fingerprints:
pairs of trie nodes are followed downwards together, their differing bits
are added up, and a pair is dropped once it exceeds its error budget.  With
at most three differing bits among four quarters of 16 bits, one quarter is
equal and another half holds at most one difference; so four rotations of
the fingerprints, each starting with another quarter, find every link under
tight budgets (0 bits after 16, 1 after 32), and Spark deals the subtries
out by their first quarter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from labourlens.llm.common import connected, word_blocks, written

SEED = 42
CHUNK = 200_000


def fingerprint(data: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text, A-Z lower-cased.

    A text with fewer words than a shingle is one shingle; a text without
    words, or null, has fingerprint zero.
    """
    votes, total, carry = np.zeros(64, np.int64), 0, []
    blocks = word_blocks(data.lower()) if data else iter(())
    for block in blocks:
        words = carry + block
        carry = words[max(0, len(words) - shingle + 1):]
        if len(words) >= shingle:
            count = len(words) - shingle + 1
            texts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
            hashes = np.fromiter(map(xxh64_intdigest, texts, repeat(SEED)), "<u8", count)
            votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
            total += count
    if not total:
        return xxh64_intdigest(b" ".join(carry), SEED) if carry else 0
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Columns ``id`` and ``fp`` (the fingerprint's bits as a long), one row per input row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(x.as_py(), shingle) for x in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fp"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("fp", T.LongType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("data")) \
        .mapInArrow(compute, schema)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Group labels after linking positions ``left`` and ``right``; a label is its group's smallest position."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def trie_groups(keys: np.ndarray, budgets: list[tuple[int, int]]) -> np.ndarray:
    """Group labels of sorted distinct 64-bit ``keys`` linked within a bit budget.

    ``budgets`` lists (depth, differing bits allowed up to that depth).  A
    trie node is a range of positions; node pairs are expanded bit by bit in
    chunks, the deepest first.  A pair whose leaves already form one group
    can add nothing and is dropped, which keeps dense groups from costing
    all their pairs.
    """
    allowed = np.array([next(b for d, b in budgets if depth <= d) for depth in range(65)])
    labels = np.arange(len(keys))
    cuts = labels.copy()
    stack = [(0, np.array([[0], [len(keys)], [0], [len(keys)], [0]]))] if len(keys) > 1 else []
    while stack:
        depth, pairs = stack.pop()
        lo, hi, lo2, hi2, _ = pairs
        joined = (cuts[lo] == cuts[hi - 1]) & (cuts[lo2] == cuts[hi2 - 1]) & (labels[lo] == labels[lo2])
        pairs = pairs[:, ~joined]
        lo, hi, lo2, hi2, _ = pairs
        leaves = (hi - lo == 1) & (hi2 - lo2 == 1)
        if leaves.any():
            x, y = lo[leaves], lo2[leaves]
            near = np.bitwise_count(keys[x] ^ keys[y]) <= allowed[64]
            if near.any():
                labels = merge_labels(labels, x[near], y[near])
                cuts = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
            pairs = pairs[:, ~leaves]
        if not pairs.shape[1]:
            continue
        lo, hi, lo2, hi2, bits = pairs
        shift = np.uint64(63 - depth)
        middle = [np.clip(np.searchsorted(keys, (keys[a] >> shift | np.uint64(1)) << shift), a, b)
                  for a, b in ((lo, hi), (lo2, hi2))]
        crossing = np.array([lo, middle[0], middle[1], hi2, bits + 1])
        mirrored = np.array([middle[0], hi, lo2, middle[1], bits + 1])[:, lo != lo2]
        level = np.concatenate([crossing, mirrored, np.array([lo, middle[0], lo2, middle[1], bits]),
                                np.array([middle[0], hi, middle[1], hi2, bits])], axis=1)
        level = level[:, (level[0] < level[1]) & (level[2] < level[3]) & (level[4] <= allowed[depth + 1])]
        for start in range(0, level.shape[1], CHUNK):
            stack.append((depth + 1, level[:, start:start + CHUNK]))
    return labels


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits.

    ``prints`` has distinct ``fp`` with a representative ``id``.  Each
    subtrie returns a spanning forest of its links, at most one per
    fingerprint, so a dense group never yields its pairs.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the quarter rotations cover distances of 0 to 3 bits")
    budgets = [(16, 0), (32, min(1, max_bits)), (64, max_bits)]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        turns, keys = table["turn"].to_numpy(), table["key"].to_numpy().view(np.uint64)
        for turn in np.unique(turns):
            own = np.flatnonzero(turns == turn)
            own = own[np.argsort(keys[own])]
            labels = trie_groups(keys[own], budgets)
            linked = np.flatnonzero(labels != np.arange(len(own)))
            if len(linked):
                ids = table["id"]
                yield from pa.table({"a": ids.take(own[linked]), "b": ids.take(own[labels[linked]])}).to_batches()

    kind = prints.schema["id"].dataType
    turned = F.expr("transform(array(0, 16, 32, 48), t -> struct(t AS turn, "
                    "CASE WHEN t = 0 THEN fp ELSE shiftleft(fp, t) | shiftrightunsigned(fp, 64 - t) END AS key))")
    subtries = prints.select("id", F.inline(turned)).select("id", "turn", "key") \
        .repartition("turn", F.shiftrightunsigned("key", 48))
    return subtries.mapInArrow(join, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and group of every document: ``id``, ``fp``, ``component``.

    ``component`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document's own included.  Equal texts
    share a fingerprint and are linked through it; documents without words
    form one group.  Rows without an id keep their fingerprint and take part
    in no link of their own; repeated ids return one row each.  An empty
    table gives an empty result.
    """
    marked = written(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    prints = written(marked.groupBy("fp").agg(F.min("id").alias("id")), "distinct-fingerprints")
    groups = connected(near_links(prints.where("id IS NOT NULL"), max_bits), "a", "b")
    rooted = prints.join(groups, prints["id"] == groups["node"], "left") \
        .select(F.col("fp").alias("own"), F.coalesce("root", "id").alias("component"))
    return marked.join(rooted, marked["fp"] == rooted["own"]).select("id", "fp", "component")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The row with the smallest id of every near-duplicate group, columns unchanged.

    Rows are told apart by id and text, so repeated ids with different texts
    are judged by themselves and of exact repeats one row stays.
    """
    # The row stays whole beside the names used here, which its columns may have too.
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    groups = near_duplicates(docs.select(key.alias("group_key"), F.col(text_col).alias("group_text")), "group_key", "group_text", shingle, max_bits)
    first = groups.where("id = component").select(F.col("id").alias("first_key")).distinct()
    keyed = docs.select(F.struct("*").alias("row"), key.alias("group_key"))
    repeat = F.row_number().over(Window.partitionBy("group_key").orderBy("group_key"))
    return keyed.join(first, keyed["group_key"] == first["first_key"], "left_semi") \
        .withColumn("group_repeat", repeat).where("group_repeat = 1").select("row.*")
