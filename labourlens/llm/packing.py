"""Packing of tokenised documents into training sequences of bounded length.

Tokens come from a given tokenizer file.  Bins are filled by best-two-fit:
the largest remaining piece opens a bin, the largest piece that fits follows
until none does, and then the bin's smallest piece gives way to two unpacked
pieces whenever these fill the widened gap more tightly.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labourlens.llm.common import text_blocks, written

GROUP_PIECES = 50_000
FLUSH_TOKENS = 1 << 20
# Plain characters: ASCII marks and digits, and Latin and Cyrillic letters that every version of Unicode treats alike.
LETTERS = "a-z\xdf-\xf6\xf8-\u017f\u0430-\u0481"  # in lower case
PLAIN = "\n!-~\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u017f\u0400-\u0481"
PARTS = re.compile(f"[{LETTERS}]+|\n|'(?:[stmd]|re|ve|ll)|[0-9]|[!-/:-@\\[-`{{-~]+|\0")  # what ``CUTS`` makes of plain words
CUTS = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}


class WordEncoder:
    """Token ids of texts through a cache of encoded word parts.

    Tokenizers that split at white space encode every word by itself, so the
    ids of a text are those of its words in a row, and a word that is frequent
    in a block of texts is looked up once.  If the tokenizer cuts words by
    ``CUTS``, words of plain characters are cut here and only parts that
    aren't known go through its merges: words in capitals or with marks around
    them share parts with others.  Any other word is one part, encoded by the
    whole tokenizer.  Beyond ``limit`` parts the cache keeps the frequent ones.
    """

    def __init__(self, definition: str, limit: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.limit = Tokenizer.from_str(definition), limit
        self.merger, self.closing = None, np.zeros(0, bool)
        rules = json.loads(definition)
        special, vocabulary, suffix = rules.get("added_tokens", []), rules["model"].get("vocab"), rules["model"].get("end_of_word_suffix")
        if suffix and all(rules.get(name) == rule for name, rule in CUTS.items()) and not any(x["normalized"] for x in special) \
                and all(letter + suffix in vocabulary for letter in pre_tokenizers.ByteLevel.alphabet()):
            self.merger = Tokenizer(self.tokenizer.model)
            self.merger.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            self.closing = np.zeros(max(vocabulary.values()) + 1, bool)  # whether a token ends a part
            self.closing[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            # Special tokens are found before words are cut: a word that may hold one isn't plain.
            self.odd = re.compile("|".join([f"[^{PLAIN}]", *(re.escape(x["content"][0]) for x in special)]))
        self.known = {"\n": 0}  # places in ``tokens``; the first part ends a word and has no ids
        self.tokens = pa.array([[]], pa.list_(pa.uint32()))
        self.uses = np.zeros(1, np.int64)

    def forget(self) -> None:
        """Keep the parts used most, a quarter of the limit at most."""
        enough = np.partition(self.uses, -self.limit // 4)[-self.limit // 4] if 4 * len(self.uses) > self.limit else 0
        kept = np.union1d([0], np.flatnonzero(self.uses > max(1, enough)))
        parts = list(self.known)
        self.known = {parts[i]: place for place, i in enumerate(kept.tolist())}
        self.tokens, self.uses = self.tokens.take(pa.array(kept)), self.uses[kept] // 2

    def cut(self, text: str) -> tuple[list[str], set[str]]:
        """Parts of the words in ``text``, a line feed after each word, and which parts are whole words."""
        if self.merger and not self.odd.search(text):
            return PARTS.findall(text.lower()), set()
        words = text.split("\n")[:-1]
        whole = [w for w in words if not self.merger or self.odd.search(w)]
        odd = set(whole)
        following = iter(whole)
        parts = PARTS.findall("".join("\0\n" if w in odd else f"{w}\n" for w in words).lower())
        return [next(following) if part == "\0" else part for part in parts], odd

    def learn(self, parts: list[str], whole: list[str], together: int = 50) -> None:
        """Encode parts by the merges alone, many at a time, and whole words by the tokenizer."""
        lines = [" ".join(parts[i:i + together]) for i in range(0, len(parts), together)]
        merged = self.merger.encode_batch_fast(lines, add_special_tokens=False) if lines else []
        found = self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(x.ids for x in merged + found), np.uint32)
        sizes = np.fromiter(map(len, found), np.int64, len(whole))
        first = len(ids) - sizes.sum()
        ends = np.concatenate([[0], np.flatnonzero(self.closing[ids[:first]]) + 1, first + np.cumsum(sizes)])
        self.known.update(zip(parts + whole, range(len(self.uses), len(self.uses) + len(ends) - 1), strict=True))
        self.tokens = pa.concat_arrays([self.tokens, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))])
        self.uses = np.concatenate([self.uses, np.zeros(len(ends) - 1, np.int64)])

    def encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Token ids of each word."""
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b"\n")[0].as_py()
        parts, odd = self.cut(lines.decode("utf-8", "replace") + "\n")
        new = set(parts).difference(self.known)
        if len(self.known) + len(new) > self.limit:
            self.forget()
            new = set(parts).difference(self.known)
        if new:
            self.learn(list(new - odd), list(new & odd))
        places = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
        self.uses += np.bincount(places, minlength=len(self.uses))
        found = self.tokens.take(pa.array(places))
        ends = np.append(0, found.offsets.to_numpy()[1:][places == 0])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.values)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
        words = split.values.view(pa.binary()).dictionary_encode()
        found = self.encode_words(words.dictionary).take(words.indices)
        ids, stops = found.values.to_numpy(), found.offsets.to_numpy()[split.offsets.to_numpy()].tolist()
        return [ids[start:stop] for start, stop in pairwise(stops)]


def encode_documents(encoder: WordEncoder, texts: Iterable[bytes | None], block_words: int = 250_000) -> Iterator[np.ndarray]:
    """Token ids of each text; texts are gathered into blocks of about so many words of eight bytes."""
    blocks: list[bytes] = []
    last: list[bool] = []
    parts: list[np.ndarray] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        for ids, ends in zip(encoder.encode(blocks), last, strict=True):
            parts.append(ids)
            if ends:
                yield np.concatenate(parts)
                parts.clear()
        blocks.clear()
        last.clear()

    for text in texts:
        for block in text_blocks(text or b""):
            blocks.append(block)
            last.append(False)
            size += len(block)
            if size >= 8 * block_words:
                yield from flush()
                size = 0
        blocks.append(b"")
        last.append(True)
    yield from flush()


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 max_tokens: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Pieces of tokenised documents: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    ``tokenizer`` is the path of a tokenizer file whose pre-tokenizer splits
    at white space; the file is read once here and travels with the tasks.
    Every document ends with ``end_id``; only documents beyond
    ``max_tokens`` are cut.  ``keep_ids`` adds the token ids themselves.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    fields = [T.StructField("id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
              T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
              T.StructField("ids_crc32", T.LongType())]
    if keep_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))
    kinds = defaultdict(pa.int64, piece=pa.int32(), ids=pa.list_(pa.int32()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition)  # one for each task: the worker lives on and serves others
        for batch in batches:
            rows, columns, tokens = [], defaultdict(list), 0
            for row, ids in enumerate(encode_documents(encoder, (x.as_py() for x in batch.column(1)))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), max_tokens)):
                    part = ids[start:start + max_tokens]
                    rows.append(row)
                    for name, value in (("piece", piece), ("start", start), ("length", len(part)),
                                        ("ids_crc32", zlib.crc32(part)), *([("ids", part.view(np.int32))] if keep_ids else [])):
                        columns[name].append(value)
                tokens += len(ids)
                if tokens > FLUSH_TOKENS:
                    yield pieces(batch.column(0), rows, columns)
                    rows, columns, tokens = [], defaultdict(list), 0
            yield pieces(batch.column(0), rows, columns)

    def pieces(ids: pa.Array, rows: list[int], columns: dict[str, list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            ids.take(pa.array(rows, pa.int64())), *(pa.array(columns[f.name], kinds[f.name]) for f in fields[1:])],
            [f.name for f in fields])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("data")) \
        .mapInArrow(cut, T.StructType(fields))


def tighter_pair(free: int, counts: list[int], room: int, beaten: int) -> tuple[int, int] | None:
    """Two available lengths with the largest sum over ``beaten`` that fits ``room``.

    ``free`` has bit L set while a piece of length L is unpacked.
    """
    best = None
    larger = free & ((1 << room) - 1)
    while larger:
        a = larger.bit_length() - 1
        if 2 * a <= beaten:
            break
        larger ^= 1 << a
        partners = free & ((2 << min(a, room - a)) - 1)
        if counts[a] < 2:
            partners &= ~(1 << a)
        if partners and a + (b := partners.bit_length() - 1) > beaten:
            best, beaten = (a, b), a + b
            if beaten == room:
                break
    return best


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of positions in ``lengths`` (each 1 to ``capacity``), every position in one bin."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for position, length in enumerate(lengths.tolist()):
        waiting[length].append(position)
    counts = [len(x) for x in waiting]
    free = sum(1 << length for length, n in enumerate(counts) if n)
    bins = []
    while free:
        held: list[int] = []
        gap = capacity
        while fitting := free & ((2 << gap) - 1):
            length = fitting.bit_length() - 1
            held.append(length)
            gap -= length
            counts[length] -= 1
            free ^= 0 if counts[length] else 1 << length
        while gap and len(held) > 1 and (pair := tighter_pair(free, counts, held[-1] + gap, held[-1])):
            smallest = held.pop()
            gap += smallest - sum(pair)
            for length in pair:
                counts[length] -= 1
                free ^= 0 if counts[length] else 1 << length
            counts[smallest] += 1
            free |= 1 << smallest
            held = sorted([*held, *pair], reverse=True)
        bins.append([waiting[length].pop() for length in held])
    return bins


def pack(lengths: DataFrame, max_tokens: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``sequence_id`` and ``offset`` for every ``piece_key`` of a written table with its ``length``.

    Pieces are dealt round into groups of about ``group_pieces``, each with
    the same mix of lengths, and each group is packed by one task; a group
    leaves at most a few loose bins, whatever the size of the table.
    """
    groups = max(1, -(-lengths.count() // group_pieces))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        bins = best_two_fit(frame["length"].to_numpy(), max_tokens)
        order = np.fromiter((i for held in bins for i in held), np.int64, len(frame))
        sizes = np.fromiter(map(len, bins), np.int64, len(bins))
        length = frame["length"].to_numpy()[order]
        ends = np.cumsum(length)
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        return pd.DataFrame({"piece_key": frame["piece_key"].to_numpy()[order],
                             "sequence_id": (frame["packing_group"].to_numpy() << 32) + np.repeat(np.arange(len(bins)), sizes),
                             "offset": ends - length - (ends - length)[first]})

    return lengths.select("piece_key", "length", F.pmod(F.monotonically_increasing_id(), F.lit(groups)).alias("packing_group")) \
        .groupBy("packing_group").applyInPandas(place, "piece_key long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   max_tokens: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Pack whole documents into sequences of at most ``max_tokens`` tokens.

    Returns a row per piece: ``id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, (``ids``,) ``sequence_id`` and ``offset``.  A null or
    empty text is a document of the end token alone; null and repeated ids
    are packed like any others; an empty table gives no pieces.
    ``tokenizer`` defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer, id_col, text_col, max_tokens, end_id, keep_ids)
    pieces = written(pieces.withColumn("piece_key", F.monotonically_increasing_id()), "pieces")
    # Only keys and lengths are packed; token ids meet their places in a join.
    return pieces.join(pack(pieces, max_tokens), "piece_key").drop("piece_key")
