"""Removal of long passages that documents repeat, as over a suffix array.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Finding them sorts all suffixes by their first
``length`` bytes, done here by prefix doubling on fingerprints: positions
are ranked by short prefixes, those with a unique rank are dropped, and the
rest are ranked again by longer ones until the threshold is reached.

* Short ranks: every string of ``length`` bytes is represented by the
  smallest hash among its shorter strings, at first half as long.  Equal
  strings have equal representatives, so positions whose representative
  occurs in one document only are unique and dropped.
* Long ranks: what remains is cut into stretches at places chosen by their
  content.  A stretch that a smaller document also has is settled whole.
* Both steps run again with longer ranks and finer stretches on what is
  still open.  The few strings that then still share a rank are compared by
  themselves, at their full length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from labourlens.llm.common import written

GRAMS = (1 / 2, 3 / 4, 7 / 8)  # lengths of the strings behind the ranks, as parts of the threshold
BATCH_BYTES = 1 << 17  # small enough for the processor's cache
BUCKET_RANKS = 3 << 19  # in one task; a rank takes some 50 bytes there
FLUSH_RANKS = 1 << 20
PARTS = "id long, tag long, start long, data binary"


def mixed_pair(left: np.ndarray, right: np.ndarray, left_size: int) -> np.ndarray:
    """Hashes of joined strings, good enough to tell strings apart."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) ^ (right + np.uint64(left_size))
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(29)


def summed_pair(left: np.ndarray, right: np.ndarray, left_size: int) -> np.ndarray:
    """Polynomial sums of joined strings: much cheaper, and enough for ranks, where a wrong tie costs time only."""
    total = right * np.uint64(pow(0x9E3779B97F4A7C15, left_size, 1 << 64))
    total += left
    return total


def rolling_hashes(codes: np.ndarray, size: int, join: Callable[[np.ndarray, np.ndarray, int], np.ndarray] = mixed_pair) -> np.ndarray:
    """64-bit hashes of all strings of ``size`` symbols, joined from hashes of powers of two."""
    power, span, whole, covered = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9), 1, None, 0
    while True:
        if size & span:
            whole = power if whole is None else join(whole[:len(power) - covered], power[covered:], covered)
            covered += span
        if 2 * span > size:
            return whole[:max(0, len(codes) - size + 1)]
        power = join(power[:-span], power[span:], span) if len(power) > span else power[:0]
        span *= 2


def representatives(codes: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For each string of ``length`` bytes, the smallest hash of a ``gram``-byte string in it."""
    sums, span, want = rolling_hashes(codes, gram, summed_pair), 1, length - gram + 1
    least = sums ^ sums >> np.uint64(32)
    least *= np.uint64(0xD6E8FEB86659FD93)
    least ^= least >> np.uint64(29)
    while 2 * span <= want:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[:len(least) - (want - span)], least[want - span:])


@dataclass(frozen=True)
class Runs:
    """Texts joined into one buffer, and the runs of strings with equal representatives in them.

    ``row``, ``first``, ``end`` and ``least`` describe each run: its text,
    the first string start, the start after its last, and the representative.
    """

    rows: pa.RecordBatch
    codes: np.ndarray
    begins: np.ndarray
    row: np.ndarray
    first: np.ndarray
    end: np.ndarray
    least: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, data: list[bytes], length: int, gram: int) -> Runs:
        codes = np.frombuffer(b"".join(data), np.uint8)
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        begins = np.cumsum(lengths) - lengths
        stops = begins + np.maximum(lengths - length + 1, 0)
        least = representatives(codes, length, gram)
        edge = np.zeros(len(codes) + 1, np.int32)
        np.add.at(edge, begins, 1)
        np.add.at(edge, stops, -1)
        inside = np.cumsum(edge)[:len(least)] > 0
        new = np.concatenate([[True], least[1:] != least[:-1]])
        new[begins[begins < len(least)]] = True
        first = np.flatnonzero(new & inside)
        row = np.searchsorted(begins, first, "right") - 1
        return cls(rows, codes, begins, row, first, np.minimum(np.append(first[1:], len(codes)), stops[row]), least[first])

    def parts(self, stays: np.ndarray, breaks: np.ndarray, length: int) -> pa.RecordBatch:
        """Text under the runs that stay, adjacent ones joined unless one is in ``breaks``, as rows of ``PARTS``."""
        joined = np.concatenate([[False], stays[1:] & stays[:-1] & (self.first[1:] == self.end[:-1])
                                 & (self.row[1:] == self.row[:-1]) & ~breaks[1:]])
        first = np.flatnonzero(stays & ~joined)
        last = np.flatnonzero(stays & ~np.append(joined[1:], False))
        whole = self.codes.tobytes()
        data = [whole[a:b] for a, b in zip(self.first[first].tolist(), (self.end[last] + length - 1).tolist())]
        owner = self.row[first]
        at = self.rows["start"].to_numpy()[owner] + self.first[first] - self.begins[owner]
        return pa.RecordBatch.from_arrays([
            pa.array(self.rows["id"].to_numpy()[owner]), pa.array(self.rows["tag"].to_numpy()[owner]),
            pa.array(at, pa.int64()), pa.array(data, pa.binary())], ["id", "tag", "start", "data"])


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with about ``BATCH_BYTES`` of text (column ``data``) at a time.

    Copies made of a slice stay small however many rows Spark hands over at
    once; a text beyond the size is a slice of its own.
    """
    for batch in batches:
        group = np.cumsum(pc.fill_null(pc.binary_length(batch.column("data")), 0).to_numpy(), dtype=np.int64) // BATCH_BYTES
        edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]])) if len(batch) else [0]
        for a, b in zip(edges[:-1], edges[1:]):
            yield batch.slice(a, b - a)


def text_runs(batches: Iterable[pa.RecordBatch], length: int, gram: int) -> Iterator[Runs]:
    """Runs of all texts (column ``data``), a slice at a time; texts shorter than ``length`` have no strings."""
    for rows in slices(batches):
        data = [x or b"" for x in rows.column("data").to_pylist()]
        if sum(map(len, data)) >= length:
            runs = Runs.of(rows, data, length, gram)
            if len(runs.row):
                yield runs


def low_bytes_first(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones: small numbers compress to about a byte."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def numbers_of(data: pa.Buffer, kind: type) -> np.ndarray:
    """The numbers that ``low_bytes_first`` turned into bytes."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def packed_ranks(found: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """A row per bucket (high half of ``found``): steps between sorted ids, ranks of each id, and the ranks."""
    order = np.lexsort((ids, found >> 32))
    found, ids = found[order], ids[order]
    bucket = found >> 32
    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
    packed = []
    for a, b in zip(edges[:-1], edges[1:]):
        distinct, counts = np.unique(ids[a:b], return_counts=True)
        packed.append((int(bucket[a]), low_bytes_first(np.diff(distinct, prepend=np.int64(0))),
                       low_bytes_first(counts.astype(np.uint32)), (found[a:b] & 0xFFFFFFFF).astype(np.uint32).tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*packed)], ["bucket", "ids", "counts", "ranks"])


def shared_ranks(batches: Iterable[pa.RecordBatch], at_once: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """``rank_id`` and ``ranks``: each document's ranks that another one has too, a row per bucket.

    About ``at_once`` packed ranks are looked at together.
    """
    held: dict[int, list] = {}
    for batch in batches:
        for bucket, ids, counts, found in zip(*batch.columns):
            held.setdefault(bucket.as_py(), []).append((
                np.cumsum(numbers_of(ids.as_buffer(), np.int64)), numbers_of(counts.as_buffer(), np.uint32),
                np.frombuffer(found.as_buffer(), np.uint32)))
    for bucket in list(held):
        ids, counts, found = (np.concatenate(x) for x in zip(*held.pop(bucket)))
        # A rank and the place of its document's id make one number, so sorting needs no further arrays.
        keys = np.repeat(np.arange(len(ids), dtype=np.uint64), counts)
        keys |= found.astype(np.uint64) << np.uint64(32)
        keys.sort()
        begin, shared = 0, [keys[:0]]
        while begin < len(keys):
            last = keys[min(begin + at_once, len(keys)) - 1] | np.uint64(0xFFFFFFFF)
            part = keys[begin:(begin := int(np.searchsorted(keys, last, "right")))]
            rank, owner = part >> np.uint64(32), ids[part & np.uint64(0xFFFFFFFF)]
            edges = np.flatnonzero(np.concatenate([[True], rank[1:] != rank[:-1]]))
            varied = np.minimum.reduceat(owner, edges) != np.maximum.reduceat(owner, edges)
            shared.append(part[np.repeat(varied, np.diff(np.append(edges, len(rank))))])
        keys = np.concatenate(shared)
        keys = np.sort(keys << np.uint64(32) | keys >> np.uint64(32))  # by document now
        owner = keys >> np.uint64(32)
        edges = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1], [True]])) if len(keys) else np.zeros(1, np.int64)
        ranks = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(keys.astype(np.uint32).view(np.int32)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[owner[edges[:-1]]]), ranks], ["rank_id", "ranks"])


def repeated_parts(texts: DataFrame, length: int, gram: int, nested: bool = False) -> DataFrame:
    """Parts of ``texts`` whose strings may occur in two documents (columns ``PARTS``).

    Short ranks travel packed: a row per batch and bucket with sorted ids and
    32-bit remainders, a tenth of what single rows would take.  A remainder
    that two different hashes share only lets a unique string stay longer.
    Every bucket has a task of its own, and their number follows the size of
    the texts.  ``nested`` gathers a document's many texts first, so that its
    ranks travel back once.
    """
    size = texts.agg(F.sum(F.octet_length("data")).alias("bytes")).first()["bytes"] or 0
    # The smallest of n hashes in a row changes every (n + 1) / 2 places.
    buckets = max(24, 2 * size // (length - gram + 2) // BUCKET_RANKS)

    def code(least: np.ndarray) -> np.ndarray:
        return (least % np.uint64(buckets) << np.uint64(32) | least // np.uint64(buckets) & np.uint64(0xFFFFFFFF)).view(np.int64)

    def ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for runs in text_runs(batches, length, gram):
            held.append((code(runs.least), runs.rows["id"].to_numpy()[runs.row]))
            size += len(held[-1][0])
            if size >= FLUSH_RANKS:
                yield packed_ranks(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if held:
            yield packed_ranks(*map(np.concatenate, zip(*held)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owned = lambda ranks, owner: owner << 32 | ranks & 0xFFFFFFFF
        for batch in batches:
            for runs in text_runs([unnested(batch)], length, gram):
                owner = runs.rows["owner"].to_numpy()
                documents = np.unique(owner)
                known = batch.column(2).take(pa.array(documents))
                known_owner = np.repeat(documents, known.value_lengths().to_numpy())
                stays = np.isin(owned(code(runs.least), owner[runs.row]), owned(known.flatten().to_numpy().astype(np.int64), known_owner))
                yield runs.parts(stays, np.zeros(len(stays), bool), length)

    def unnested(batch: pa.RecordBatch) -> pa.RecordBatch:
        """A row per text again, with its document's row as ``owner``; ranks stay with the document."""
        owner = pa.array(np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column(1)).to_numpy()))
        held = batch.column(1).flatten()
        return pa.RecordBatch.from_arrays([batch.column(0).take(owner), *(held.field(i) for i in range(3)), owner],
                                          ["id", "tag", "start", "data", "owner"])

    exchanged = texts.select("id", "data").mapInArrow(ranks, "bucket long, ids binary, counts binary, ranks binary") \
        .repartitionById(buckets, F.col("bucket").cast("int")).mapInArrow(shared_ranks, "rank_id long, ranks array<int>")
    per_document = exchanged.groupBy("rank_id").agg(F.flatten(F.collect_list("ranks")).alias("ranks"))
    documents = texts.select("id", F.struct("tag", "start", "data").alias("text"))
    documents = documents.groupBy("id").agg(F.collect_list("text").alias("texts")) if nested \
        else documents.select("id", F.array("text").alias("texts"))
    return documents.join(per_document, documents["id"] == per_document["rank_id"]).select("id", "texts", "ranks") \
        .mapInArrow(cut, PARTS)


def settle_stretches(open_parts: DataFrame, length: int, gram: int, sparsity: int) -> DataFrame:
    """Cut parts into stretches and settle those that a smaller document has too.

    Returns ``PARTS`` and ``strings``, the number of strings; ``data`` is
    null where the stretch is settled as repeated.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in text_runs(batches, length, gram):
            breaks = runs.least // np.uint64(7) % np.uint64(sparsity) == 0
            batch = runs.parts(np.ones(len(breaks), bool), breaks, length)
            keys = [xxh3_128_digest(x) for x in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], [*batch.schema.names, "stretch"])

    stretches = open_parts.mapInArrow(cut, PARTS + ", stretch binary")
    owners = stretches.groupBy(F.col("stretch").alias("owned")).agg(F.min("id").alias("owner"))
    return written(stretches.join(owners, stretches["stretch"] == owners["owned"]).select(
        "id", "tag", "start", (F.octet_length("data") - (length - 1)).cast("long").alias("strings"),
        F.when(F.col("id") == F.col("owner"), F.col("data")).alias("data")), "stretches")


def repeated_strings(open_parts: DataFrame, length: int, gram: int) -> DataFrame:
    """``id``, ``tag``, ``start`` of every single string that a smaller document has too."""
    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in text_runs(batches, length, gram):
            counts = runs.end - runs.first
            row = np.repeat(runs.row, counts)
            at = np.arange(len(row)) + np.repeat(runs.first - np.cumsum(counts) + counts, counts)
            strings = rolling_hashes(runs.codes, length)[at].view(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(runs.rows["id"].to_numpy()[row]), pa.array(runs.rows["tag"].to_numpy()[row]),
                pa.array(runs.rows["start"].to_numpy()[row] + at - runs.begins[row]), pa.array(strings)], ["id", "tag", "start", "string"])

    strings = open_parts.mapInArrow(single, "id long, tag long, start long, string long")
    owners = strings.groupBy(F.col("string").alias("owned")).agg(F.min("id").alias("owner"))
    return strings.join(owners, strings["string"] == owners["owned"]).where("id > owner").select("id", "tag", "start")


def merged_spans(starts: np.ndarray, strings: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the maximal runs of bytes under the given strings."""
    order = np.argsort(starts)
    begins, ends = starts[order], np.maximum.accumulate((starts + strings + length - 1)[order])
    new = np.concatenate([[True], begins[1:] > ends[:-1]])
    return begins[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]


def whole_characters(text: bytes, begins: Iterable[int], ends: Iterable[int]) -> tuple[list[int], list[int]]:
    """The spans widened over the UTF-8 characters that their edges cut in two."""
    wide: list[list[int]] = []
    for begin, end in zip(begins, ends):
        # A character has at most three bytes after its first.
        begin = next((i for i in range(begin, max(begin - 4, -1), -1) if text[i] & 0xC0 != 0x80), begin)
        end = next((i for i in range(end, min(end + 4, len(text))) if text[i] & 0xC0 != 0x80), min(end + 3, len(text)))
        if wide and begin <= wide[-1][1]:
            wide[-1][1] = end
        else:
            wide.append([begin, end])
    return [a for a, _ in wide], [b for _, b in wide]


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                    keep_row: bool = False, keep_characters: bool = False) -> DataFrame:
    """Remove passages of ``length`` bytes or more that a smaller document has.

    Returns a row per input row: ``id``, ``n_bytes``, ``spans`` (begin and
    end byte of each removed run) and ``kept``, the remaining bytes.  Matches
    never cross documents and are judged on the input.  A null text is
    empty; equal ids never cover each other; a row without an id counts as
    larger than all others.  Ids are integers.  ``keep_row`` adds the other
    input columns as the struct ``row``.  With ``keep_characters`` a character
    that a span's edge cuts in two goes with the span.
    """
    if length < 32:
        raise ValueError("passages of at least 32 bytes are supported")
    grams = [int(length * part) for part in GRAMS]
    data = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"), F.xxhash64(data).alias("tag"),
                        F.lit(0).cast("long").alias("start"), data.alias("data"),
                        F.struct(*(docs[c] for c in docs.columns if c != text_col)).alias("row"))
    extra = ["row"] if keep_row else []
    rest, settled = texts.select("id", "tag", "start", "data"), []
    for turn, sparsity in enumerate((8, 2)):
        left = written(repeated_parts(rest, length, grams[turn], nested=turn > 0), "repeated-parts")
        stretches = settle_stretches(left, length, grams[turn], sparsity)
        settled.append(stretches.where("data IS NULL").select("id", "tag", "start", "strings"))
        rest = stretches.where("data IS NOT NULL").select("id", "tag", "start", "data")
    left = written(repeated_parts(rest, length, grams[2], nested=True), "repeated-parts")
    last = written(repeated_strings(left, length, grams[2]), "repeated-strings")  # before texts take disk in the join below
    covered = settled[0].union(settled[1]).union(last.withColumn("strings", F.lit(1).cast("long")))
    found = covered.groupBy(F.col("id").alias("found_id"), F.col("tag").alias("found_tag")) \
        .agg(F.collect_list("start").alias("starts"), F.collect_list("strings").alias("strings"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, spans = [], []
            for text, starts, strings in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                begins, ends = merged_spans(np.array(starts), np.array(strings), length) if starts else ((), ())
                if keep_characters:
                    begins, ends = whole_characters(text, map(int, begins), map(int, ends))
                spans.append([{"begin": int(a), "end": int(b)} for a, b in zip(begins, ends)])
                edges = [0, *(int(x) for pair in zip(begins, ends) for x in pair), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            lengths = pa.array([len(x) for x in batch.column(1).to_pylist()], pa.int64())
            found_spans = pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), lengths, found_spans, pa.array(kept, pa.binary()), *batch.columns[4:]],
                                             ["id", "n_bytes", "spans", "kept", *extra])

    schema = T.StructType.fromDDL("id long, n_bytes long, spans array<struct<begin: long, end: long>>, kept binary")
    return texts.join(found, (texts["id"] == found["found_id"]) & (texts["tag"] == found["found_tag"]), "left") \
        .select(F.expr(f"nullif(id, {2**63 - 1}L)").alias("id"), "data", "starts", "strings", *extra) \
        .mapInArrow(remove, T.StructType([*schema, *(texts.schema[c] for c in extra)]))
