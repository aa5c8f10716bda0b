"""Toxicity of documents from a learned lexicon, misspellings and context.

The lexicon is a trie of words and word stems that set toxic documents apart.
A Levenshtein automaton runs through the trie along with every distinct word
of a text, so that misspelled terms are found too.  Each match counts by how
often its term and its misspelling mark toxic documents, and by the window
around it: a term that is quoted or stands alone says less than open abuse.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from labourlens.llm.common import word_blocks, written
from labourlens.llm.quality_classifier import logistic_curve

# Words are runs of letters (A-Z become small), digits and the signs that stand in for letters.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c >= 128 or c in b"@$*" else 32 for c in range(256))
END = " "  # ends the terms that are whole words
SHORTEST, LONGEST = 3, 16
HELD_WORDS = 500_000
NEAR = 120  # bytes of context on each side of a match
MARK = rb"(?:[\"']|\xe2\x80[\x98-\x9e]|\xc2[\xab\xbb])"
OPENING = re.compile(rb"(?<![^\s(\[])" + MARK + rb"(?=\S)")
CLOSING = re.compile(rb"(?<=\S)" + MARK + rb"(?![\w\x80-\xff])")

Match = tuple[int, int]  # number of a term, and errors in its spelling


def allowed_errors(term: str) -> int:
    """Whole words may have one error from five letters on, two from nine on.

    A stem stands for many words already and must match as it is.
    """
    return (len(term) > 5) + (len(term) > 9) if term.endswith(END) else 0


class Lexicon:
    """A trie of terms with the Levenshtein automaton that reads words along it.

    The automaton's state is the set of trie nodes it may have reached, each
    with the fewest errors; states and steps are worked out when first needed.
    A misspelling keeps the first letter.  A term that ends in ``END`` must
    match to the end of the word, any other is a stem.
    """

    def __init__(self, terms: list[str]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.term_at: dict[int, int] = {}
        self.slack = [0]  # errors that some term below the node allows
        for number, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.slack.append(0)
                node = self.children[node][letter]
                self.slack[node] = max(self.slack[node], allowed_errors(term))
            self.term_at[node] = number
        self.restart()

    def restart(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.states: list[dict[int, int]] = []
        self.steps: list[dict[str, int]] = []  # "" stands for all letters that lead no node on
        self.matches: list[Match | None] = []
        self.known: set[bytes] = set()
        self.hits: dict[bytes, Match] = {}
        self.state({})
        self.state({0: 0})

    def state(self, reached: dict[int, int]) -> int:
        key = frozenset(reached.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(reached)
            self.steps.append({})
            found = [(errors, self.term_at[node]) for node, errors in reached.items()
                     if node in self.term_at and errors <= allowed_errors(self.terms[self.term_at[node]])]
            self.matches.append(min(found)[::-1] if found else None)
        return self.numbers[key]

    def step(self, state: int, letter: str) -> int:
        """The state after one more letter of a word; 0 if no term is in reach."""
        if not any(letter in self.children[node] for node in self.states[state]):
            if "" in self.steps[state]:
                self.steps[state][letter] = self.steps[state][""]
                return self.steps[state][letter]
            letter = ""
        reached: dict[int, int] = {}

        def reach(node: int, errors: int) -> None:
            if errors <= self.slack[node] and errors < reached.get(node, 9):
                reached[node] = errors
                for below in self.children[node].values():  # the word lacks a letter
                    reach(below, errors + 1)

        for node, errors in self.states[state].items():
            if letter in self.children[node]:
                reach(self.children[node][letter], errors)
            if node:
                reach(node, errors + 1)  # the word has a letter too many
                for below in self.children[node].values():
                    reach(below, errors + 1)
        self.steps[state][letter] = number = self.state(reached)
        return number

    def match(self, word: str) -> Match | None:
        """The term with the fewest errors that the word holds."""
        state, best = 1, None
        for letter in word + END:
            following = self.steps[state].get(letter)
            state = self.step(state, letter) if following is None else following
            if not state:
                break
            found = self.matches[state]
            if found and (best is None or found[1] < best[1]):
                best = found
        return best

    def found(self, words: set[bytes]) -> dict[bytes, Match]:
        """The matches among distinct words."""
        if len(self.known) > HELD_WORDS or len(self.states) > HELD_WORDS:
            self.restart()
        new = words - self.known
        self.known |= new
        for word in new:
            if match := self.match(word.decode("utf-8", "replace")):
                self.hits[word] = match
        return {word: self.hits[word] for word in words & self.hits.keys()}


def quoted(before: bytes, after: bytes) -> bool:
    """Whether a quotation opens before a match and closes after it."""
    last = [max((m.start() for m in kind.finditer(before)), default=-1) for kind in (OPENING, CLOSING)]
    return last[0] > last[1] and CLOSING.search(after) is not None


def term_evidence(lexicon: Lexicon, data: bytes) -> set[tuple[int, int, int]]:
    """Terms of a whole text with their errors and contexts.

    The context is 1 for a quoted term, plus 2 for one without another match near it.
    """
    plain = data.translate(LETTERS)
    matches: dict[bytes, Match] = {}
    for words in word_blocks(plain):
        matches.update(lexicon.found(set(words)))
    if not matches:
        return set()
    out = set()
    ahead = re.finditer(rb"(?<![^ ])(?:" + b"|".join(map(re.escape, matches)) + rb")(?![^ ])", plain)
    previous, here = -NEAR - 1, next(ahead, None)
    while here:
        following = next(ahead, None)
        start, end = here.span()
        alone = start - previous > NEAR and (following is None or following.start() - end > NEAR)
        inside = quoted(data[max(0, start - NEAR):start], data[end - 1:end + NEAR])
        out.add((*matches[here[0]], inside + 2 * alone))
        previous, here = end, following
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Terms, the weight of each with its errors, the weight of contexts, and a logistic curve."""

    terms: list[str]
    weights: dict[Match, float] = field(default_factory=dict)
    contexts: tuple[float, ...] = (1.0, 1.0, 1.0, 1.0)
    slope: float = 0.0
    offset: float = 0.0

    def weight(self, evidence: set[tuple[int, int, int]]) -> float:
        best: dict[int, float] = defaultdict(float)
        for term, errors, context in evidence:
            best[term] = max(best[term], self.weights.get((term, errors), 0.0) * self.contexts[context])
        return float(np.log1p(sum(best.values())))

    def score(self, evidence: set[tuple[int, int, int]]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.weight(evidence) + self.offset, -30, 30))))


def stems(data: bytes) -> set[str]:
    """Beginnings of the words of a text, and the whole words with their end."""
    distinct: set[bytes] = set()
    for words in word_blocks(data.translate(LETTERS)):
        distinct.update(words)
    out = set()
    for word in distinct:
        whole = word.decode("utf-8", "replace") + END
        out.update(whole[:n] for n in range(SHORTEST, min(len(whole), LONGEST) + 1))
    return out


def sketch(data: bytes, size: int = 8) -> list[int]:
    """Smallest hashes of the runs of five words, one for each of ``size`` hash functions."""
    lowest = np.full(size, np.iinfo(np.uint64).max)
    salts = np.random.default_rng(5).integers(1, 1 << 62, size, np.uint64) * np.uint64(2) + np.uint64(1)
    before: list[bytes] = []
    for words in word_blocks(data.translate(LETTERS)):
        words = before + words
        codes = np.array([xxh64_intdigest(w) for w in words], np.uint64)
        runs = sum(np.roll(codes, -i) * np.uint64(31 ** i) for i in range(5))[:max(1, len(codes) - 4)]
        runs ^= runs >> np.uint64(29)
        lowest = np.minimum(lowest, [(runs * salt).min() for salt in salts])
        before = words[-4:]
    return lowest.view(np.int64).tolist()


def without_copies(sample: DataFrame) -> DataFrame:
    """One text of each group of near copies, whose words would all look telling otherwise."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [sketch(x.as_py() or b"") for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.list_(pa.int64()))], ["row", "hashes"])

    hashes = sample.select("row", "data").mapInArrow(run, "row long, hashes array<long>").select("row", F.posexplode("hashes"))
    first = hashes.groupBy("pos", "col").agg(F.min("row").alias("first")).groupBy("first").count().where("count = 8")
    return sample.join(F.broadcast(first), sample["row"] == first["first"], "left_semi")


def stem_counts(sample: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """Documents per ``stem``, of all stems or those ``among`` some."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found = stems(text.as_py() or b"")
                counts.update(found if among is None else found & among)
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["stem", "count"])

    return sample.select("data").mapInArrow(run, "stem string, count long").groupBy("stem").agg(F.sum("count").alias("count"))


def telling_terms(toxic: dict[str, int], clean: dict[str, int], documents: tuple[int, int], most: int = 500) -> list[str]:
    """Stems whose documents are toxic far more often than chance allows.

    ``documents`` are the numbers of clean and toxic ones.  Of stems that
    begin with one another the most telling is taken, the longest of equals.
    """
    rate = documents[1] / sum(documents)
    gain = {}
    for stem, hits in toxic.items():
        misses = clean.get(stem, 0)
        share = hits / (hits + misses)
        if share > max(0.5, rate):
            gain[stem] = hits * log(share / rate) + (misses * log((1 - share) / (1 - rate)) if misses else 0.0)
    taken: list[str] = []
    closed: set[str] = set()
    for stem in sorted(gain, key=lambda s: (-gain[s], -len(s), s)):
        if gain[stem] < log(len(toxic)) + 3 or len(taken) == most:
            break
        beginnings = {stem[:n] for n in range(SHORTEST, len(stem) + 1)}
        if stem not in closed and not beginnings & set(taken):
            taken.append(stem)
            closed |= beginnings
    return taken


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_rows: int = 20_000) -> ToxicityModel:
    """Learn terms, their weights and those of contexts from labelled documents.

    ``labels`` marks documents 0 or 1; at most ``max_rows`` of them are used,
    chosen by a hash of their ids.  Without documents of both labels, or
    without telling terms, all documents get the same score.
    """
    spark = docs.sparkSession
    chosen = labels.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("label")) \
        .where("label IN (0, 1) AND label_id IS NOT NULL").dropDuplicates(["label_id"]).orderBy(F.xxhash64("label_id"), "label_id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("data"))
    sample = written(texts.join(F.broadcast(chosen), texts["id"] == chosen["label_id"])
                     .select("label", "data", F.monotonically_increasing_id().alias("row")), "labelled-texts")
    sample = written(without_copies(sample), "labelled-texts")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    documents = sizes.get(0, 0), sizes.get(1, 0)
    if not all(documents):
        return ToxicityModel([])
    # A stem in fewer documents can't be telling; the rest are at most a few hundred for each document of the sample.
    toxic = dict(map(tuple, stem_counts(sample.where("label = 1")).where(F.col("count") > 2).orderBy(F.desc("count"), "stem").limit(100_000).collect()))
    clean = dict(map(tuple, stem_counts(sample.where("label = 0"), frozenset(toxic)).collect()))
    terms = telling_terms(toxic, clean, documents)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            found = [[n for match in sorted(term_evidence(lexicon, x.as_py() or b"")) for n in match] for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["label", "found"])

    seen = sample.select("label", "data").mapInArrow(find, "label int, found array<int>").groupBy("label", "found").count().collect()
    evidence = [(r["label"], {tuple(r["found"][i:i + 3]) for i in range(0, len(r["found"]), 3)}, r["count"]) for r in seen]
    return weighed(terms, evidence, documents[1] / sum(documents))


def weighed(terms: list[str], evidence: list[tuple[int, set[tuple[int, int, int]], int]], rate: float) -> ToxicityModel:
    """Weights from labelled evidence, each smoothed by two documents that follow what is likely beforehand."""
    matches: dict[Match, list[int]] = defaultdict(lambda: [0, 0])
    for label, found, count in evidence:
        for match in {x[:2] for x in found}:
            matches[match][label] += count
    shares = {(term, errors): (matches[term, errors][1] + 2 * (0.9, 0.8, 0.7)[errors]) / (sum(matches[term, errors]) + 2)
              for term, name in enumerate(terms) for errors in range(allowed_errors(name) + 1)}
    weights = {match: max(0.0, log(share / (1 - share)) - log(rate / (1 - rate))) for match, share in shares.items()}
    # A context counts by how many of its documents are toxic, against how many their terms let expect:
    # open among others, quoted among others, open and alone, quoted and alone.
    toxic, expected = [2.0, 0.8, 1.4, 0.2], [2.0] * 4
    for label, found, count in evidence:
        if len({x[2] for x in found}) == 1:  # others don't tell contexts apart
            context = next(iter(found))[2]
            toxic[context] += label * count
            expected[context] += count * max(shares[x[:2]] for x in found)
    factors = tuple(min(1.0, a / b) for a, b in zip(toxic, expected))
    plain = ToxicityModel(terms, weights, factors)
    # The curve needs few points: equal evidence counts as often as it occurs, up to a bound.
    points = [(plain.weight(found), label, min(count, 1000)) for label, found, count in evidence]
    margins, marks, times = map(np.array, zip(*points))
    return ToxicityModel(terms, weights, factors, *logistic_curve(np.repeat(margins, times), np.repeat(marks, times)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``score`` and the number of ``terms`` found, for every document from its whole text alone.

    Null and empty texts hold no terms and get the lowest score; null and
    repeated ids are scored like any others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.terms)
        for batch in batches:
            found = [term_evidence(lexicon, x.as_py() or b"") for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(model.score, found), pa.float64()),
                                              pa.array([len({x[0] for x in f}) for f in found], pa.int32())], ["id", "score", "terms"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("score", T.DoubleType()),
                           T.StructField("terms", T.IntegerType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("data")).mapInArrow(run, schema)
