"""Quality rules: statistics of whole texts judged by fixed limits and by an
isolation forest.

The forest cuts the rule statistics of a sample at random; documents that
few cuts separate from all others are anomalous.  Labelled documents
calibrate how anomalous a document must be to go.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labourlens.llm.common import WHITE_SPACE, word_blocks

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["symbol_share", "upper_share", "mark_share", "word_length"]  # what the forest cuts
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
MARKS = bytes(c for c in range(33, 127) if c not in UPPER + LOWER + b"0123456789.,'-")
CONTINUED = bytes(range(0x80, 0xC0))


def repeated_words(ids: np.ndarray, distinct: int) -> int:
    """Words inside five-word windows that occur at least twice, the first occurrence included."""
    count = len(ids) - WINDOW + 1
    if count < 2:
        return 0
    codes, span = ids[:count], max(distinct, 1)
    for i in range(1, WINDOW):
        if span * distinct >= 1 << 62:
            codes, span = np.unique(codes, return_inverse=True)[1], count
        codes, span = codes * distinct + ids[i:i + count], span * distinct
    _, which, often = np.unique(codes, return_inverse=True, return_counts=True)
    repeated = often[which] > 1
    covered = np.zeros(len(ids), bool)
    for i in range(WINDOW):
        covered[i:i + count] |= repeated
    return int(covered.sum())


def text_statistics(data: bytes | None) -> tuple[float, ...]:
    """``COUNTS`` and ``SHARES`` of a UTF-8 text; null counts as empty."""
    data = data or b""
    known: dict[bytes, int] = {}
    parts = [np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
             for words in word_blocks(data)]
    ids = np.concatenate([np.zeros(0, np.int64), *parts])
    n_words = len(ids)
    held = lambda characters: len(data) - len(data.translate(None, characters))
    word_chars = len(data.translate(None, WHITE_SPACE + CONTINUED))
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_dup_lines = len(lines) - len(set(lines))
    n_symbols, upper, chars = held(SYMBOLS), held(UPPER), max(word_chars, 1)
    shares = (n_symbols / chars, upper / max(upper + held(LOWER), 1), held(MARKS) / chars, word_chars / max(n_words, 1))
    return n_words, word_chars, n_symbols, n_dup_lines, repeated_words(ids, len(known)), *shares


def statistics_frame(texts: list[bytes | None]) -> pd.DataFrame:
    values = np.array([text_statistics(x) for x in texts], np.float64).reshape(-1, len(COUNTS) + len(SHARES))
    return pd.DataFrame(values, columns=COUNTS + SHARES).astype({c: np.int64 for c in COUNTS})


def rule_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``COUNTS`` and ``SHARES`` of every document."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = statistics_frame(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(frame[c]) for c in frame)], ["id", *frame])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                           *(T.StructField(c, T.LongType()) for c in COUNTS),
                           *(T.StructField(c, T.DoubleType()) for c in SHARES)])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("data")) \
        .mapInArrow(compute, schema)


def usual_path(n: np.ndarray | float) -> np.ndarray:
    """Average path length of an unsuccessful search in a random tree of ``n`` rows."""
    n = np.asarray(n, np.float64)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), 0.0)


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays by tree and node; ``paths`` is the path length where a node is a leaf."""

    feature: np.ndarray
    cut: np.ndarray
    paths: np.ndarray
    height: int
    usual: float

    @classmethod
    def grow(cls, rows: np.ndarray, trees: int = 200, tree_rows: int = 64, seed: int = 7) -> IsolationForest:
        random = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(rows))
        height = max(1, int(np.ceil(np.log2(max(tree_rows, 2)))))
        size = 2 ** (height + 1)
        feature, cut, paths = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
        for tree in range(trees):
            waiting = [(1, 0, rows[random.choice(len(rows), tree_rows, replace=False)])]
            while waiting:
                node, depth, own = waiting.pop()
                low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(1), np.zeros(1))
                varied = np.flatnonzero(high > low)
                if depth == height or not len(varied):
                    paths[tree, node] = depth + usual_path(len(own))
                    continue
                which = random.choice(varied)
                feature[tree, node], cut[tree, node] = which, random.uniform(low[which], high[which])
                right = own[:, which] > cut[tree, node]
                waiting += [(2 * node, depth + 1, own[~right]), (2 * node + 1, depth + 1, own[right])]
        return cls(feature, cut, paths, height, float(usual_path(tree_rows)) or 1.0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, 0 to 1: near 1 where few cuts isolate it."""
        total = np.zeros(len(rows))
        everyone = np.arange(len(rows))
        for feature, cut, paths in zip(self.feature, self.cut, self.paths):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.height):
                own = feature[node]
                further = 2 * node + (rows[everyone, own] > cut[node])
                node = np.where(own >= 0, further, node)
            total += paths[node]
        return 2.0 ** (-total / (len(self.feature) * self.usual))


@dataclass(frozen=True)
class QualityRules:
    """Fixed limits, a forest and the anomaly from which a document goes."""

    forest: IsolationForest | None
    threshold: float
    least_words: int = 10
    most_repeated: int = 20

    def judge(self, frame: pd.DataFrame) -> pd.DataFrame:
        """``base_failed``, ``anomaly`` and ``kept`` of rows of statistics."""
        failed = (frame["n_words"] < self.least_words) | (
            100 * frame["n_repeat_words"] > self.most_repeated * frame["n_words"])
        anomaly = self.forest.score(frame[SHARES].to_numpy()) if self.forest and len(frame) else np.zeros(len(frame))
        return pd.DataFrame({"base_failed": failed, "anomaly": anomaly, "kept": ~failed & (anomaly < self.threshold)})


def judged(statistics: DataFrame, rules: QualityRules) -> DataFrame:
    """``statistics`` with the columns of ``QualityRules.judge``."""
    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.concat([frame, rules.judge(frame)], axis=1)

    return statistics.mapInPandas(judge, T.StructType([
        *statistics.schema, T.StructField("base_failed", T.BooleanType()), T.StructField("anomaly", T.DoubleType()),
        T.StructField("kept", T.BooleanType())]))


def fit_rules(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
              most_good_lost: float = 0.002, trees: int = 200, tree_rows: int = 64) -> QualityRules:
    """Grow the forest and calibrate its threshold on all labelled documents.

    Each of ``trees`` trees sees ``tree_rows`` documents, drawn from the
    ``trees * tree_rows`` with the smallest hashes of their id and statistics
    among those that pass the fixed limits, so a group of copies takes the part
    of the sample that it has of the documents.  The threshold is the lowest anomaly
    above which at most ``most_good_lost`` of the documents labelled 1 lie.
    Without documents of both labels the forest rejects nothing.
    """
    passing = judged(statistics, QualityRules(None, 1.0)).where("kept").drop("base_failed", "anomaly", "kept")
    sample = passing.orderBy(F.xxhash64("id", *SHARES)).select(*SHARES).limit(trees * tree_rows).toPandas()
    if not len(sample):
        return QualityRules(None, 2.0)
    forest = IsolationForest.grow(sample.to_numpy(), trees, tree_rows)
    known = labels.select(F.col(id_col).alias("label_id"), F.col(label_col).alias("label")).where("label IN (0, 1)")
    scored = judged(passing.join(known, passing["id"] == known["label_id"]).drop("label_id"), QualityRules(forest, 2.0))
    levels = scored.groupBy(F.floor(F.col("anomaly") * 2000).alias("level")) \
        .agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad")).toPandas().sort_values("level")
    if not len(levels) or not levels["good"].sum() or not levels["bad"].sum():
        return QualityRules(forest, 2.0)
    above = levels["good"][::-1].cumsum()[::-1]
    allowed = levels["level"][above <= most_good_lost * levels["good"].sum()]
    return QualityRules(forest, float(allowed.min()) / 2000 if len(allowed) else 2.0)


def keep_good(docs: DataFrame, rules: QualityRules, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, all columns unchanged.

    A null or empty text has no words and goes; null or repeated ids and
    further columns play no part.
    """
    @F.pandas_udf(T.BooleanType())
    def kept(texts: pd.Series) -> pd.Series:
        return rules.judge(statistics_frame(texts.tolist()))["kept"]

    return docs.where(kept(F.col(text_col).cast("binary")))
