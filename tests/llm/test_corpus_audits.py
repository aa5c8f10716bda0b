"""Source divergence, filter audit and toxicity against brute-force versions on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from labourlens.llm import filter_audit, quality_rules, simhash, source_divergence, source_mix, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, id string, items string, part string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows() -> list[tuple]:
    """Invented texts with copies, marks, capitals, long and empty ones, and rows without a language or source."""
    draw = random.Random(8)
    words = ["".join(draw.choice("abcdeéÉß") for _ in range(draw.randint(1, 4))) for _ in range(150)]
    texts = [" ".join(draw.choices(words[:draw.choice((40, 150))], k=draw.choice((20, 120, 260)))) for _ in range(120)]
    texts += [texts[3]] * 4 + [texts[9].upper(), texts[10] + " $5", "a1b2\x00c", "", None, None, " \n", " ".join(draw.choices(words, k=20_000))]
    return [(i * 7, text, [None, "en", "de", "en"][i % 4], [None, "a", "b", "ß", "a"][i % 5], "x", "y", "z") for i, text in enumerate(texts)] \
        + [(9_000, "123 456", "it", "a", "x", "y", "z"), (9_001, None, "it", "b", "x", "y", "z")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_divergence_equals_sums_over_all_terms(docs, nothing):
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for row in docs.collect():
        lang, source = row.lang or "", row.source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (row.text or "").translate(small))
        groups[lang].add(source)
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    want = []
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= 10]
        total = {s: sum(counts[lang, s][t] for t in kept) for s in sources}
        share = lambda n, of: 1 + 10 ** 9 * (n + 2) // (of + 2 * len(kept))
        shares = {s: {t: share(counts[lang, s][t], total[s]) for t in kept} for s in sources}
        whole = {t: share(sum(counts[lang, s][t] for s in sources), sum(total.values())) for t in kept}
        for s in sources:
            pairs = sorted((-sum(gap(shares[s][t], shares[o][t]) for t in kept), o.encode()) for o in sources - {s})
            apart = sorted((-gap(shares[s][t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and shares[s][t] > whole[t])
            want += [(lang, s, part, item.decode(), -value, rank + 1)
                     for part, found in (("pair", pairs), ("term", apart[:10])) for rank, (value, item) in enumerate(found)]
    assert ("it", "a", "pair", "b", 0, 1) in want
    assert sorted(map(tuple, source_divergence.source_divergence(docs).collect())) == sorted(want)
    assert source_divergence.source_divergence(nothing).count() == 0


def test_shares_of_large_counts_are_exact(spark):
    share = source_divergence.share(F.lit(3 * 10 ** 12), F.lit(10 ** 13), F.lit(7))
    assert spark.range(1).select(share.alias("p")).first().p == 1 + 10 ** 9 * (3 * 10 ** 12 + 2) // (10 ** 13 + 14)


def test_filter_audit_equals_filtering_in_every_order(spark, docs, nothing):
    labels = spark.createDataFrame([(i * 7, i % 3 and 1, None if i % 5 == 0 else i % 2) for i in range(0, 140, 2)] + [(None, 1, 1), (5, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    marks = {r.doc_id: r for r in labels.collect()}
    rows = docs.collect()
    first = {}
    for row in sorted(rows, key=lambda r: r.doc_id):
        first.setdefault(row.text or "", row.doc_id)
    parts = defaultdict(list)
    for row in rows:
        text = row.text or ""
        words = WORD.findall(text)
        failed = (len(words) < 200, 2 * len(set(words)) < len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                  bool(re.search(r"[#$%&*|]", text)), first[text] != row.doc_id)
        mark = marks.get(row.doc_id)
        parts[row.lang or ""].append(({x for x, bad in zip("ABCDE", failed) if bad}, bool(mark and mark.quality == 1), bool(mark and mark.toxic == 1)))
    want = {}
    for part, held in parts.items():
        removed_by, found = Counter(), {}
        for order in permutations("ABCDE"):
            left = held
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                removed_by[name] += len(gone)
                found[part, "".join(order), step] = (len(left), len(gone), sum(name in x[0] for x in held) - len(gone),
                                                     sum(x[0] == {name} for x in held), sum(x[1] for x in gone), sum(x[2] for x in gone))
        want |= {key: (*value, removed_by[key[1][key[2] - 1]]) for key, value in found.items()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(docs, labels).collect()}
    assert got == want
    assert filter_audit.audit_filters(nothing, labels).count() == 0


def test_rows_without_an_id_are_documents_of_their_own(spark):
    rows = spark.createDataFrame([(None, "same"), (None, "same"), (3, "same"), (3, "same")], "doc_id long, text string").withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    audit = filter_audit.audit_filters(rows, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (audit.kept, audit.removed) == (1, 2)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_what_edit_distance_allows():
    terms = ["grompel ", "zwackelton ", "snirf ", "blu ", "plocht"]  # invented words stand for insults
    lexicon = toxicity.Lexicon(terms)
    draw = random.Random(2)
    words = [t.strip() for t in terms] + ["plochtig", "plohtig", "blue"]
    for term in terms * 60:
        letters = list(term.strip())
        for _ in range(draw.randint(0, 3)):
            i = draw.randint(1, len(letters))
            letters[i:i + draw.randint(0, 1)] = draw.choices("aeglmn", k=draw.randint(0, 1))
        words.append("".join(letters))
    for word in words:
        fits = [edits(word[1:], t[1:].strip()) for t in terms if t.endswith(" ") and t[0] == word[:1]
                and edits(word[1:], t[1:].strip()) <= toxicity.allowed_errors(t)] + [0] * word.startswith("plocht")
        match = lexicon.match(word)
        assert (match and match[1]) == (min(fits) if fits else None), word


def test_toxicity_tells_held_out_documents_and_quotations_apart(spark, docs, nothing):
    """Texts of invented words; three of them stand for insults."""
    draw = random.Random(6)
    plain = ["".join(draw.choice("abdeiklmnorst") for _ in range(draw.randint(3, 9))) for _ in range(400)]
    insults = ["grompel", "zwackelton", "snirfo"]

    def text(kind: int) -> str:
        words = draw.choices(plain, k=60)
        if kind == 1:
            for word in draw.choices(insults, k=3):
                words.insert(draw.randrange(60), word)
        if kind == 2:
            words[30:30] = ["„" + draw.choice(insults) + "“"]
        return " ".join(words)

    rows = [(i, text(kind), int(kind == 1)) for i, kind in enumerate([0, 1, 0, 2, 0, 0] * 100)]
    known = spark.createDataFrame(rows + rows[:1] * 50, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(known, known.where("doc_id < 400"))
    assert {"grompel", "zwackelton", "snirfo"} == {t.strip() for t in model.terms}
    scored = toxicity.score_toxicity(known.where("doc_id >= 400"), model).join(known.withColumnRenamed("doc_id", "id"), "id")
    assert scored.where((F.col("score") >= 0.5) != (F.col("toxic") == 1)).count() == 0
    odd = spark.createDataFrame([(1, "You gromppel and zwakelton, snirfo!"), (2, None), (3, "")], "doc_id long, text string")
    scores = {r.id: r.score for r in toxicity.score_toxicity(odd, model).collect()}
    assert scores[1] > 0.5 > scores[2] == scores[3]
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(nothing, known)).where("score <> 0.5").count() == 0
    assert toxicity.score_toxicity(nothing, model).count() == 0


def test_near_copies_count_once(spark):
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(500)]
    texts = [" ".join(draw.choices(words, k=200)) for _ in range(5)]
    rows = [(i, (texts[i % 5] + f" {i}").encode()) for i in range(40)]
    kept = toxicity.without_copies(spark.createDataFrame(rows, "row long, data binary")).collect()
    assert np.unique([r.row % 5 for r in kept]).tolist() == list(range(5)) and len(kept) == 5


def test_columns_named_like_inner_ones_come_back_unchanged(spark):
    draw = random.Random(9)
    texts = [" ".join(f"w{draw.randrange(900)}" for _ in range(40)) for _ in range(12)]
    names = "doc_id long, text string, source string, row string, group_key string, mix_id string, mix_nth string, mix_copies string"
    docs = spark.createDataFrame([(i, text, "ab"[i % 2], f"r{i}", f"g{i}", f"m{i}", f"n{i}", f"c{i}") for i, text in enumerate(texts + texts[:3])], names)
    rows = {tuple(r) for r in docs.collect()}
    assert sorted(map(tuple, simhash.one_of_each(docs).collect())) == sorted(r for r in rows if r[0] < 12)
    mixed = source_mix.repeat_documents(docs, source_mix.mix_sources(docs))
    assert mixed.schema.simpleString() == docs.schema.simpleString() and {tuple(r) for r in mixed.collect()} <= rows


def test_copies_do_not_fill_the_sample_of_the_forest(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choice(("ab", "cde", "fghij", "klmnopq")) + str(draw.randrange(500)) for _ in range(draw.randint(40, 90))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    statistics = quality_rules.rule_statistics(docs)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    copies = statistics.where("id = 0").withColumn("id", F.explode(F.sequence(F.lit(1000).cast("long"), F.lit(20_999).cast("long"))))
    rules = quality_rules.fit_rules(statistics.union(copies.select(*statistics.columns)), labels)
    scores = [r.anomaly for r in quality_rules.judged(statistics, rules).collect()]
    assert len(set(scores)) > 100 and max(scores) > 0.6
