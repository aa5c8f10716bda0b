"""Quality classifier: naive Bayes support vectors over n-grams.

Indicators of n-grams are scaled by the log ratio of their counts in good
and bad documents; a linear hinge-loss model is fitted to them by dual
coordinate descent, and a logistic curve turns its margins into scores.
N-grams are hashed and taken from the bytes of the text, from its pattern of
character kinds, and from the pattern of words that repeat the one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labourlens.llm.common import word_blocks, written

BITS = 18
# Kinds of bytes: capital, small (all letters beyond ASCII too), digit, or the byte itself.
KINDS = np.arange(256, dtype=np.uint32)
KINDS[65:91], KINDS[97:123], KINDS[128:], KINDS[48:58] = 65, 97, 97, 48
STEP = 1 << 20


def ngram_features(data: bytes | None) -> np.ndarray:
    """Sorted distinct feature numbers, below 2 ** BITS, of a whole UTF-8 text."""
    data = data or b""
    present = np.zeros(1 << BITS, bool)
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    for start in range(0, len(codes), STEP):
        raw = codes[start:start + STEP + 5]
        for symbols, sizes, salt in ((raw, (3,), 0), (KINDS[raw], (2, 3, 4, 5), 1)):
            code = symbols.astype(np.uint64)
            for size in range(2, max(sizes) + 1):
                if len(symbols) < size:
                    break
                code = (code[:-1] << np.uint64(8)) | symbols[size - 1:]
                if size in sizes:
                    mixed = (code + np.uint64(salt << 60 | size << 56)) * np.uint64(0x9E3779B97F4A7C15)
                    present[mixed >> np.uint64(64 - BITS)] = True
    before, run = None, 0
    for words in word_blocks(data):
        same = [a == b for a, b in zip(words, [before, *words])]
        before = words[-1] if words else before
        if any(same):
            flags = np.array([0, 0, 0, *same])
            present[np.unique(flags[3:] + 2 * flags[2:-1] + 4 * flags[1:-2] + 8 * flags[:-3])] = True
    return np.flatnonzero(present).astype(np.int32)


def hinge_descent(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float = 1.0,
                  passes: int = 15, seed: int = 3) -> np.ndarray:
    """Weights of the linear hinge-loss model over rows ``scale[features]`` of unit length."""
    random = np.random.default_rng(seed)
    weights, duals = np.zeros(len(scale)), np.zeros(len(rows))
    signs = np.where(labels == 1, 1.0, -1.0)
    values = [scale[x] / (np.linalg.norm(scale[x]) or 1.0) for x in rows]
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            if not len(rows[i]):
                continue
            slack = 1 - signs[i] * (weights[rows[i]] @ values[i])
            new = min(max(duals[i] + slack, 0.0), cost)
            if new != duals[i]:
                weights[rows[i]] += (new - duals[i]) * signs[i] * values[i]
                duals[i] = new
    return weights


def logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve of ``labels`` over ``margins``, with smoothed targets."""
    good, bad = labels.sum(), len(labels) - labels.sum()
    wanted = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([margins, np.ones(len(margins))], 1)
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (wanted - p) - 1e-3 * beta)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


@dataclass(frozen=True)
class QualityModel:
    """Weights over scaled indicators and the logistic curve of their margins."""

    weights: np.ndarray
    scale: np.ndarray
    slope: float
    offset: float

    def score(self, features: np.ndarray) -> float:
        """0 to 1: how likely a text with these features is good."""
        scale = self.scale[features]
        length = np.sqrt(scale @ scale) or 1.0
        margin = (self.weights[features] @ scale) / length
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_labels: int = 100_000, max_rows: int = 8_000) -> QualityModel:
    """Learn from the documents that ``labels`` marks 0 or 1.

    Labels are sampled by a hash of their ids.  N-gram counts per class cover
    about ``max_labels`` labelled documents, all if there are fewer, so the
    labels can always be sent to every task and texts are never shuffled.
    The hinge-loss model is fitted to at most ``max_rows`` of these; every
    fifth of them calibrates the scores.  Labels without an id, with another
    value or of missing documents are left out, and of several for one id any
    one counts.  Null and empty texts are documents without n-grams.  Without
    documents of both labels every score is 0.5.
    """
    known = labels.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("long").alias("label")) \
        .where("label IN (0, 1)").dropDuplicates(["label_id"])
    size = max(known.count(), 1)
    place = F.pmod(F.xxhash64("label_id"), F.lit(1 << 40)) * size / (1 << 40)  # evenly spread over 0 to size
    known = F.broadcast(known.where(place < max_labels).withColumn("sampled", place < max_rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BITS), np.int64)
        names = ["label", "feature", "count", "features"]
        for batch in batches:
            chosen, examples = [], []
            for label, sampled, data in zip(*(c.to_pylist() for c in batch.columns)):
                features = ngram_features(data)
                totals[label, features] += 1
                if sampled:
                    chosen.append(label)
                    examples.append(features.tobytes())
            yield pa.RecordBatch.from_arrays([
                pa.array(chosen, pa.int64()), pa.nulls(len(chosen), pa.int64()), pa.nulls(len(chosen), pa.int64()),
                pa.array(examples, pa.binary())], names)
        label, feature = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(feature), pa.array(totals[label, feature]),
                                          pa.nulls(len(label), pa.binary())], names)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("data"))
    counted = written(texts.join(known, texts["id"] == known["label_id"]).select("label", "sampled", "data")
                      .mapInArrow(count, "label long, feature long, count long, features binary"), "ngram-counts")
    totals = counted.where("features IS NULL").groupBy("label", "feature").agg(F.sum("count").alias("count")).toPandas()
    sample = counted.where("features IS NOT NULL").select("label", "features").limit(max_rows).toPandas()
    labels_of = sample["label"].to_numpy()
    if len(set(labels_of)) < 2:
        return QualityModel(np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0, 0.0)
    counts = np.ones((2, 1 << BITS))
    counts[totals["label"], totals["feature"]] += totals["count"]
    share_of = counts / counts.sum(1, keepdims=True)
    scale = np.log(share_of[1] / share_of[0])
    rows = [np.frombuffer(x, np.int32) for x in sample["features"]]
    aside = np.arange(len(rows)) % 5 == 0
    if len(set(labels_of[~aside])) < 2 or len(set(labels_of[aside])) < 2:
        aside[:] = False
    fitted = np.flatnonzero(~aside)
    weights = hinge_descent([rows[i] for i in fitted], labels_of[fitted], scale)
    plain = QualityModel(weights, scale, 1.0, 0.0)
    curve = np.flatnonzero(aside) if aside.any() else fitted
    scores = np.array([plain.score(rows[i]) for i in curve])
    return QualityModel(weights, scale, *logistic_curve(np.log(scores / (1 - scores)), labels_of[curve]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` of every document, from its whole text alone.

    Null and empty texts have no n-grams and get the score of a zero margin;
    null and repeated ids are scored like any others.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(ngram_features(x.as_py())) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("score", T.DoubleType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("data")) \
        .mapInArrow(compute, schema)
