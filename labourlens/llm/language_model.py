"""Word bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts the word pairs of all training texts, dealt out by the hash of
their first word.  Each bucket becomes a set of sorted hash arrays on shared
storage, and scoring tasks map these files into memory, so a worker holds
only the pages it looks at.  Discounts follow from counts of counts.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from labourlens.llm.common import shared_folder, word_blocks, written

# Hashes of the end of a text and of the place before its first word; words hold no white space.
END, BEGIN = (np.uint64(xxh64_intdigest(x)) for x in (b"\n", b"\r"))
FLUSH_TOKENS = 1_500_000
BUCKET_BYTES = 16 << 20


def hashed_tokens(text: bytes | None) -> Iterator[np.ndarray]:
    """Hashes of a text's words, A-Z lower-cased, in blocks, and of its end."""
    for words in word_blocks((text or b"").lower()):
        yield np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    yield np.array([END])


def token_blocks(texts: Iterator[bytes | None], most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tokens of many texts in blocks of about ``most``.

    Yields the hash before each token, the token's hash, and its text's
    number.  A long text may span blocks.
    """
    parts: list[tuple] = []
    size = 0
    for number, text in enumerate(texts):
        last = BEGIN
        for hashes in hashed_tokens(text):
            if len(hashes):
                parts.append((np.concatenate([[last], hashes[:-1]]), hashes, np.full(len(hashes), number)))
                last, size = hashes[-1], size + len(hashes)
            if size >= most:
                yield tuple(map(np.concatenate, zip(*parts)))
                parts, size = [], 0
    if parts:
        yield tuple(map(np.concatenate, zip(*parts)))


def pair_keys(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    """One 64-bit hash for a pair of word hashes."""
    mixed = (before ^ before >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + token
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(27)


def totals(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def save_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array file and rename it into place when whole."""
    system, root = FileSystem.from_uri(folder)
    system.create_dir(root)
    part = f"{root}/{name}.{os.urandom(6).hex()}.part"
    with system.open_output_stream(part) as file:
        np.lib.format.write_array_header_1_0(file, np.lib.format.header_data_from_array_1_0(array))
        file.write(array.data if len(array) else b"")
    system.move(part, f"{root}/{name}.npy")


@lru_cache(maxsize=4096)
def mapped_array(folder: str, name: str) -> np.ndarray:
    """An array file mapped into memory; from a remote store, by way of an unlinked local copy.

    A bucket that got no rows has no file and counts as empty.
    """
    system, root = FileSystem.from_uri(folder)
    path = f"{root}/{name}.npy"
    if system.get_file_info(path).type == FileType.NotFound:
        return np.zeros(0, np.uint64)
    if isinstance(system, LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with tempfile.NamedTemporaryFile() as copy:
        with system.open_input_stream(path) as source:
            while chunk := source.read(1 << 24):
                copy.write(chunk)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


def discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more from the numbers of things seen 1 to 4 times."""
    n1, n2, n3, n4 = (max(float(n), 1.0) for n in counts)
    share = n1 / (n1 + 2 * n2)
    found = (0.0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3)
    return np.array([min(max(d, 0.05 * k), 0.95 * k) for k, d in enumerate(found)])


@dataclass(frozen=True)
class LanguageModel:
    """Where the arrays are, and the sums over the whole corpus."""

    folder: str
    buckets: int
    tokens: int
    vocabulary: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_kinds: np.ndarray

    def find(self, name: str, buckets: np.ndarray, keys: np.ndarray, columns: tuple[str, ...]) -> list[np.ndarray]:
        """Values of ``keys`` in the arrays of their buckets, 0 where absent."""
        out = [np.zeros((len(keys),), np.float64) for _ in columns]
        order = np.lexsort((keys, buckets))
        edges = np.flatnonzero(np.concatenate([[True], np.diff(buckets[order]) != 0, [True]])) if len(keys) else []
        for a, b in zip(edges[:-1], edges[1:]):
            own, bucket = order[a:b], int(buckets[order[a]])
            known = mapped_array(self.folder, f"{name}-{bucket}-keys")
            if not len(known):
                continue
            at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
            there = known[at] == keys[own]
            for values, column in zip(out, columns):
                values[own[there]] = mapped_array(self.folder, f"{name}-{bucket}-{column}")[at[there]]
        return out

    def log_probabilities(self, before: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each token's probability after the one before, and its count in the corpus."""
        words, which = np.unique(token, return_inverse=True)
        count, kinds = self.find("words", words % np.uint64(self.buckets), words, ("counts", "kinds"))
        low = self.word_discounts
        # A word's share of all distinct pairs, with the discounted rest spread over the vocabulary and one unknown word.
        rest = float(low[1:] @ self.word_kinds) / max(self.pairs, 1) if self.pairs else 1.0
        plain = np.maximum(kinds - low[np.minimum(kinds, 3).astype(int)], 0) / max(self.pairs, 1) + rest / (self.vocabulary + 1)
        keys, first, pair = np.unique(pair_keys(before, token), return_index=True, return_inverse=True)
        home = before[first] % np.uint64(self.buckets)
        seen, = self.find("pairs", home, keys, ("counts",))
        total, one, two, more = self.find("contexts", home, before[first], ("totals", "ones", "twos", "mores"))
        high = self.pair_discounts
        known = np.maximum(total, 1)
        backoff = np.where(total > 0, (high[1] * one + high[2] * two + high[3] * more) / known, 1.0)
        direct = np.maximum(seen - high[np.minimum(seen, 3).astype(int)], 0) / known
        return np.log10(direct[pair] + backoff[pair] * plain[which]), count[which]


def count_of_counts(values: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(values, 5), minlength=6)[1:5].astype(np.int64)


def train(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count all texts of ``docs`` and write the model to shared storage.

    Null texts are empty; every text ends with an end token.  An empty table
    gives a model under which every word is unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).cast("binary").alias("data"))
    size = texts.agg(F.sum(F.octet_length("data")).alias("bytes")).first()["bytes"] or 0
    buckets = max(24, size // BUCKET_BYTES)
    folder = shared_folder(spark, "language-model")

    def deal(kind: str, keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Rows of packed columns, one for each bucket of ``keys``."""
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((keys, bucket))
        edges = np.flatnonzero(np.concatenate([[True], np.diff(bucket[order]) != 0, [True]])) if len(keys) else [0]
        pieces = [order[a:b] for a, b in zip(edges[:-1], edges[1:])]
        return pa.RecordBatch.from_arrays([
            pa.array([kind] * len(pieces), pa.string()), pa.array([int(bucket[p[0]]) for p in pieces], pa.int64()),
            *(pa.array([np.ascontiguousarray(c[p]).tobytes() for p in pieces], pa.binary()) for c in (keys, *columns))],
            ["kind", "bucket", "a", "b", "c"])

    packed = "kind string, bucket long, a binary, b binary, c binary"

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (x.as_py() for batch in batches for x in batch.column(0))
        for before, token, _ in token_blocks(rows, FLUSH_TOKENS):
            keys, first, times = np.unique(pair_keys(before, token), return_index=True, return_counts=True)
            yield deal("pairs", before[first], token[first], times.astype(np.uint32))

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held: dict[int, list] = {}
        for batch in batches:
            for bucket, *columns in zip(*(batch.column(i).to_pylist() for i in range(1, 5))):
                held.setdefault(bucket, []).append(columns)
        for bucket in sorted(held):
            yield bucket, *(b"".join(x) for x in zip(*held.pop(bucket)))

    def build_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, before, token, times in gathered(batches):
            before, token, times = np.frombuffer(before, np.uint64), np.frombuffer(token, np.uint64), np.frombuffer(times, np.uint32)
            keys, first, which = np.unique(pair_keys(before, token), return_index=True, return_inverse=True)
            counts = np.bincount(which, weights=times).astype(np.int64)
            before, token = before[first], token[first]
            save_array(folder, f"pairs-{bucket}-keys", keys)
            save_array(folder, f"pairs-{bucket}-counts", counts.astype(np.min_scalar_type(counts.max(initial=0))))
            contexts = totals(before, counts, *((counts == k).astype(np.int64) for k in (1, 2)), (counts > 2).astype(np.int64))
            for name, values in zip(("keys", "totals", "ones", "twos", "mores"), contexts):
                save_array(folder, f"contexts-{bucket}-{name}", values)
            yield deal("words", *totals(token, counts, np.ones(len(token), np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(["seen"]), pa.array([bucket]), pa.array([count_of_counts(counts).tobytes()]),
                                              pa.array([b""]), pa.array([b""])], ["kind", "bucket", "a", "b", "c"])

    def build_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, keys, counts, kinds in gathered(batches):
            keys, counts, kinds = totals(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.int64), np.frombuffer(kinds, np.int64))
            for name, values in (("keys", keys), ("counts", counts), ("kinds", kinds)):
                save_array(folder, f"words-{bucket}-{name}", values)
            levels = [int((kinds == 1).sum()), int((kinds == 2).sum()), int((kinds > 2).sum())]
            numbers = [int(counts.sum()), len(keys), int(kinds.sum()), *count_of_counts(kinds).tolist(), *levels]
            yield pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([numbers], pa.list_(pa.int64()))], ["bucket", "sums"])

    counted = written(texts.mapInArrow(pairs, packed).repartition(buckets, "bucket").mapInArrow(build_pairs, packed), "word-counts")
    sums = written(counted.where("kind = 'words'").repartition(buckets, "bucket")
                   .mapInArrow(build_words, "bucket long, sums array<long>"), "word-sums")
    added = sums.select(*(F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(10))).first()
    numbers = np.array([x or 0 for x in added], np.int64)
    seen = counted.where("kind = 'seen'").select("a").toPandas()["a"]
    seen = sum((np.frombuffer(x, np.int64) for x in seen), np.zeros(4, np.int64))
    return LanguageModel(folder, buckets, int(numbers[0]), int(numbers[1]), int(numbers[2]), discounts(seen),
                         discounts(numbers[3:7]), numbers[7:10])


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probability of every whole text under the model.

    Returns ``id``, ``n_tokens`` (words and the end), ``n_known`` (tokens of
    the training texts), ``base_score`` (add-one unigram model) and
    ``score``; perplexity is 10 ** (-score / n_tokens).  A null or empty text
    is its end alone; null and repeated ids are scored like any others.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((4, len(batch)))
            for before, token, owner in token_blocks((x.as_py() for x in batch.column(1)), FLUSH_TOKENS // 3):
                logs, counts = model.log_probabilities(before, token)
                base = np.log10((counts + 1) / (model.tokens + model.vocabulary + 1))
                for row, values in zip(sums, (np.ones(len(token)), counts > 0, base, logs)):
                    row += np.bincount(owner, weights=values, minlength=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x.astype(np.int64)) for x in sums[:2]),
                                              *(pa.array(x) for x in sums[2:])], ["id", "n_tokens", "n_known", "base_score", "score"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_tokens", T.LongType()),
                           T.StructField("n_known", T.LongType()), T.StructField("base_score", T.DoubleType()),
                           T.StructField("score", T.DoubleType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("data")).mapInArrow(score, schema)
