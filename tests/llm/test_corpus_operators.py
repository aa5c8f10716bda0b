"""Corpus operators against brute-force versions and round trips on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers
from xxhash import xxh64_intdigest

import corpus_pipeline
from labourlens.llm import (language_model, nearest, packing, page_text, quality_classifier, quality_rules,
                            repeated_text, simhash, source_mix, warc)

SCHEMA = "doc_id long, text string, source string, id string, size string, row string"


def made_up_texts() -> list[str | None]:
    """Invented sentences with copies, near copies, shared passages, empty, null and long texts."""
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(12, 120))) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=30))
    texts += [texts[3], texts[3], texts[5] + " end", texts[6].replace(" ", "\n", 4), f"{texts[7]} {passage} {texts[8]}", f"x{passage}", passage]
    return [*texts, None, "", " \n ", "one", "two words", "A B C D", " ".join(draw.choices(words, k=9000))]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that the operators use inside."""
    rows = [(i, text, [None, "a", "b", "ß"][i % 4], "x", "y", "z") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[4], (None, "text without an id", "a", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_keeps_every_token_and_fills_sequences(docs, nothing, data_root):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(docs, path, max_tokens=256, keep_ids=True).toPandas()
    tokenizer = Tokenizer.from_file(path)
    pieces = Counter()
    for row in docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        pieces.update((row.doc_id, start // 256, tuple(ids[start:start + 256])) for start in range(0, len(ids), 256))
    got = Counter((None if np.isnan(r.id) else int(r.id), r.piece, tuple(r.ids)) for r in packed.itertuples())
    assert got == pieces
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in packed.itertuples())
    for _, held in packed.sort_values("offset").groupby("sequence_id"):
        assert held["length"].sum() <= 256
        assert (held["length"].cumsum() - held["length"] == held["offset"]).all()
    assert packed["sequence_id"].nunique() <= packed["length"].sum() // 256 + 2
    assert packing.pack_documents(nothing, path).count() == 0


def test_two_pieces_replace_the_smallest_when_they_fit_tighter():
    bins = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sorted(sum([6, 3, 2, 2][i] for i in held) for held in bins) == [3, 10]


def test_classifier_tells_held_out_texts_apart(spark, docs, nothing):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdefg") for _ in range(5))
    rows = [(i, " ".join(word() + ("!!" if i % 3 == 0 else "") for _ in range(30)), int(i % 3 > 0)) for i in range(300)]
    known = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.fit_quality(known, known.where("doc_id < 200"))
    scores = quality_classifier.score_quality(known.where("doc_id >= 200"), model).join(known.withColumnRenamed("doc_id", "id"), "id")
    assert scores.where((F.col("score") >= 0.3) != (F.col("quality") == 1)).count() == 0
    odd = quality_classifier.score_quality(docs, model)
    assert odd.count() == docs.count() and odd.where("score NOT BETWEEN 0 AND 1 OR score IS NULL").count() == 0
    blind = quality_classifier.fit_quality(nothing, known)
    assert quality_classifier.score_quality(docs, blind).where("score <> 0.5").count() == 0


def test_language_model_equals_dense_kneser_ney(docs, nothing):
    model = language_model.train(docs)
    scored = {(r.id, r.n_tokens): r for r in language_model.score_texts(docs, model).collect()}
    texts = [(r.doc_id, [b"^", *(r.text or "").encode().lower().split(), b"$"]) for r in docs.collect()]
    pairs = Counter(p for _, w in texts for p in zip(w, w[1:]))
    count, kinds = Counter(), Counter(b for _, b in pairs)
    follow = defaultdict(list)
    for (a, b), c in pairs.items():
        count[b] += c
        follow[a].append(c)
    levels = lambda c: language_model.discounts(np.array([sum(x == k for x in c.values()) for k in (1, 2, 3, 4)]))
    high, low = levels(pairs), levels(kinds)
    rest = sum(low[min(k, 3)] for k in kinds.values()) / len(pairs)

    def probability(a, b):
        plain = max(kinds[b] - low[min(kinds[b], 3)], 0) / len(pairs) + rest / (len(count) + 1)
        total = sum(follow[a])
        return (max(pairs[a, b] - high[min(pairs[a, b], 3)], 0) + sum(high[min(c, 3)] for c in follow[a]) * plain) / total

    assert sum(probability(b"one", b) for b in count) + rest / (len(count) + 1) * sum(high[min(c, 3)] for c in follow[b"one"]) / sum(
        follow[b"one"]) == pytest.approx(1)
    for number, words in texts:
        row = scored[number, len(words) - 1]
        assert row.score == pytest.approx(sum(log10(probability(a, b)) for a, b in zip(words, words[1:])))
        assert row.base_score == pytest.approx(sum(log10((count[b] + 1) / (sum(count.values()) + len(count) + 1)) for b in words[1:]))
    unknown = language_model.score_texts(docs, language_model.train(nothing))
    assert unknown.where("n_known > 0 OR score IS NULL OR isnan(score)").count() == 0


def test_rule_statistics_and_calibrated_forest(spark, docs, nothing):
    for row in quality_rules.rule_statistics(docs).join(docs.select(F.col("doc_id").alias("id"), "text"), "id").collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        held = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words, row.n_symbols) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(held), len(re.findall(r"[#*$%&|<>]", text)))
    assert quality_rules.text_statistics(b"a b c d e f a b c d e")[4] == 10
    draw = random.Random(2)
    rows = [(i, " ".join("".join(draw.choice("abcdef") for _ in range(4)) + ("###" if i % 12 == 0 else "") for _ in range(40)),
             int(i % 12 > 0)) for i in range(600)]
    known = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = quality_rules.fit_rules(quality_rules.rule_statistics(known), known)
    kept = quality_rules.keep_good(known, rules)
    assert kept.where("quality = 0").count() == 0 and kept.count() >= 545 and kept.columns == known.columns
    assert quality_rules.keep_good(nothing, quality_rules.fit_rules(quality_rules.rule_statistics(nothing), known)).count() == 0


def test_nearest_neighbours_reach_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(400, 12)).astype(np.float32)
    vectors[50:60] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12), (1060, [None] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    scores = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query, near in found.sort_values("rank").groupby("query_id"):
        order = sorted((i for i in range(400) if i != query), key=lambda i: (-scores[query, i], i))[:20]
        hits += len(set(order) & set(near["id"]))
        assert len(near) == 20 and np.allclose(near["score"], scores[query, near["id"]])
    assert found["query_id"].nunique() == 20 and hits >= 0.9 * 400
    assert nearest.nearest_neighbours(table.where("vec_id > 999"), F.lit(True)).count() == 0


def test_mix_meets_targets_with_whole_copies(docs, nothing):
    mixed = source_mix.mix_sources(docs)
    frame = mixed.toPandas()
    assert len(frame) == docs.count() and frame["copies"].between(0, 2).all()
    target = frame.drop_duplicates(["source"])["target"].sum()
    assert target == pytest.approx(1.5 * frame["size"].sum())
    assert (frame["target"] <= 2 * frame["source_size"] + 1e-6).all()
    again = source_mix.mix_sources(docs).toPandas()
    order = ["source", "id", "size", "copies"]
    assert frame.sort_values(order)[order].reset_index(drop=True).equals(again.sort_values(order)[order].reset_index(drop=True))
    repeated = source_mix.repeat_documents(docs, mixed)
    assert repeated.columns == docs.columns and repeated.count() == frame["copies"].sum()
    assert source_mix.mix_sources(nothing).count() == 0


@pytest.mark.parametrize("part_rows", [250_000, 7])
def test_mix_tilts_rates_like_a_dense_solver(spark, monkeypatch, part_rows):
    """Rates equal those found by bisection, and a source of one size is split without missing its target."""
    monkeypatch.setattr(source_mix, "PART_ROWS", part_rows)
    draw = random.Random(8)
    sizes = {"a": [draw.randint(0, 90) for _ in range(70)], "b": [12] * 60, "c": [3, 3, 400, 7, 0], None: [5, 9, 30], "d": [0, 0], "e": [4, 8]}
    wanted = {"a": 0.4, "b": 1.3, "c": 1.25, None: 2.0, "d": 1.0, "e": 0.0}
    docs = spark.createDataFrame([(100 * i + n, "w " * size, source) for i, (source, own) in enumerate(sizes.items()) for n, size in enumerate(own)],
                                 "doc_id long, text string, source string")
    targets = spark.createDataFrame([(source, sum(own), wanted[source] * sum(own)) for source, own in sizes.items()],
                                    "source string, source_size long, target double")
    mixed = source_mix.mix_sources(docs, targets).collect()
    assert len(mixed) == docs.count()
    for source, own in sizes.items():
        rows = [r for r in mixed if r.source == source]
        low, high = -800.0, 1.0
        for _ in range(200):
            middle = (low + high) / 2
            reached = sum(x * min(2.0, np.exp(middle * x)) for x in own)
            low, high = (middle, high) if reached < wanted[source] * sum(own) else (low, middle)
        assert [r.rate for r in rows] == pytest.approx([min(2.0, np.exp(high * r.size)) if r.size else 1.0 for r in rows], abs=1e-5)
        assert all(np.floor(r.rate) - 1 <= r.copies <= 2 for r in rows)
        sums = {0}  # all that whole copies can give
        for size in own:
            sums = {x + n * size for x in sums for n in range(3)}
        best = min(abs(x - wanted[source] * sum(own)) for x in sums)
        assert abs(sum(r.taken for r in rows) - wanted[source] * sum(own)) <= best + 0.02 * sum(own)


def test_page_text_leaves_the_article(spark):
    # Invented pages: rotating notices without a telling name, an article, reader comments.
    draw = random.Random(5)
    sentence = lambda: " ".join("".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(12))
    notices = [sentence() for _ in range(4)]
    rows, wanted = [], {}
    for i in range(80):
        article = [sentence() for _ in range(3)]
        wanted[i] = f"Title {i} & more\n" + "\n".join(article)
        rows.append((i, f"https://site{i % 2}.example/a/{i}?x=1", f"<html><head><title>t</title><script>if (a<b) '</p>'</script></head><body>"
                     f"<nav><a>Home</a></nav><div class='box'>{notices[i % 4]}</div><article><h1>Title {i} &amp; more</h1>"
                     + "".join(f"<p>{x.replace(' ', ' \n ', 1)}" for x in article) + f"</article><div id=comments>{sentence()}</div><footer>f"))
    pages = spark.createDataFrame([*rows, (90, None, None), (91, "bad url", ""), (92, "http://alone.example/", "<p>Only &lt;text")],
                                  "page_id long, url string, html string")
    found = {r.id: r.text for r in page_text.main_text(pages).collect()}
    assert found == wanted | {90: "", 91: "", 92: "Only <text"}
    assert page_text.main_text(pages.limit(0)).count() == 0


def test_shared_lines_go_and_the_rest_of_their_block_stays(spark, monkeypatch):
    # Invented pages of one host: menu, byline and text are plain paragraphs of the same block.
    monkeypatch.setattr(page_text, "RANGE_BYTES", 1500)
    draw = random.Random(6)
    wanted = {i: "\n".join(" ".join(str(draw.random()) for _ in range(9)) for _ in range(2)) for i in range(60)}
    rows = [(i, f"http://plain.example/{i:02}", "<p>Home<p>News" + text.replace("\n", "<p>By our own reporters<p>").join(["<p>", "<p>Read more"]))
            for i, text in wanted.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.id: r.text for r in page_text.main_text(pages).collect()} == wanted


def test_short_articles_lose_long_menus_and_copies_keep_their_text(spark, monkeypatch):
    # Invented pages of one host: the notice is longer than any article, and every tenth article has a copy beside it.
    monkeypatch.setattr(page_text, "RANGE_BYTES", 3000)
    notice = "All that stands here may be read by everyone who finds the time. " * 4
    wanted = {i: f"Short news {i - (i % 10 == 1)} of today" for i in range(60)}
    pages = spark.createDataFrame([(i, f"http://short.example/{i:02}", f"<p>Home<p>{text}<p>{notice}") for i, text in wanted.items()],
                                  "page_id long, url string, html string")
    assert {r.id: r.text for r in page_text.main_text(pages).collect()} == wanted


@pytest.mark.parametrize("html", [
    "<div class='content has-sidebar'><p>The text</div>", "<div class='post social'><p>The text</div>",
    "<main class=no-sidebar><p>The text</main><div class=ad>Buy</div>", "<article class='category-social'>The text</article>",
    "<div class=sidebar><article>The text</article></div>", "<aside><main>The text</main></aside><aside>Buy</aside>",
    "<form id=page><nav>Home</nav><p>The text</form>", "<header><h1>The text</h1></header>",
    "<html><head><meta charset=utf-8><title>t</title><p>The text", "<head><title>t</title><style>p{}</style>\nThe text"])
def test_names_and_open_heads_do_not_lose_the_text(html):
    assert [x.text for x in page_text.page_lines(html) if not x.beside] == ["The text"]


def test_every_range_reads_the_neighbours_of_its_pages():
    places = [f"{i:03}" for i in range(40)]
    cuts = [0, 1, 3, 20, 22, 40]
    ranges = page_text.Ranges([(places[a:b][:4], places[a:b][-4:]) for a, b in zip(cuts, cuts[1:])], 4)
    for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
        assert [x for x in places if ranges.own(x) == part] == places[a:b]
        assert [x for x in places if part in ranges.reading(x, x)] == places[max(a - 4, 0):b + 4]


def test_common_lines_are_a_longest_common_subsequence():
    draw = np.random.default_rng(0)
    for _ in range(200):
        a, b = (draw.integers(0, 4, draw.integers(0, 10)) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in np.ndindex(len(a), len(b)):
            table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        x, y = page_text.common_lines(a, b)
        assert x.sum() == y.sum() == table[-1, -1] and (a[x] == b[y]).all()


def test_simhash_groups_equal_all_pairs(docs, nothing):
    def plain(text):
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(x, 42) for x in parts]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    rows = simhash.near_duplicates(docs).collect()
    prints = {(r.doc_id, plain(r.text)) for r in docs.collect()}
    assert {(r.id, r.fp % 2**64) for r in rows} == prints and len(rows) == docs.count()
    numbers = sorted(i for i, _ in prints if i is not None)
    of = dict(prints)
    group = {i: i for i in numbers}
    for _ in numbers:
        for i in numbers:
            group[i] = min(group[j] for j in numbers if (of[i] ^ of[j]).bit_count() <= 3)
    assert all(r.component == group[r.id] for r in rows if r.id is not None)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and kept.where("doc_id IS NOT NULL").count() == len(set(group.values()))
    assert simhash.near_duplicates(nothing).count() == 0


def test_trie_join_links_dense_and_sparse_groups():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**63, 40, dtype=np.uint64)
    near = np.concatenate([base ^ np.uint64(1) << draw.integers(0, 64, 40).astype(np.uint64) for _ in range(5)])
    keys = np.unique(np.concatenate([base, near, near[:50] ^ np.uint64(6)]))
    i, j = np.nonzero(np.bitwise_count(keys[:, None] ^ keys) <= 3)
    wanted = simhash.merge_labels(np.arange(len(keys)), i, j)
    found = np.arange(len(keys))
    for turn in (0, 16, 32, 48):
        turned = keys if not turn else keys << np.uint64(turn) | keys >> np.uint64(64 - turn)
        order = np.argsort(turned)
        found = simhash.merge_labels(found, order, order[simhash.trie_groups(turned[order], [(16, 0), (32, 1), (64, 3)])])
    assert (found == wanted).all()


def test_repeated_passages_equal_brute_force(docs, nothing):
    first, wanted = {}, Counter()
    rows = [(2**63 - 1 if r.doc_id is None else r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    for number, text in sorted(rows):
        for i in range(len(text) - 49):
            first.setdefault(text[i:i + 50], number)
    for number, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            gone[i:i + 50] |= first[text[i:i + 50]] < number
        wanted[None if number == 2**63 - 1 else number, len(text), np.frombuffer(text, np.uint8)[~gone].tobytes()] += 1
    found = repeated_text.remove_repeated(docs, keep_row=True).collect()
    assert Counter((r.id, r.n_bytes, bytes(r.kept)) for r in found) == wanted
    assert all(len(r.kept) == r.n_bytes - sum(s.end - s.begin for s in r.spans) and r.row.doc_id == r.id for r in found)
    assert repeated_text.remove_repeated(nothing).count() == 0


def test_texts_are_copied_a_slice_at_a_time():
    data = [b"x" * 3000] * 400 + [None, b"", b"y" * 900_000] + [b"z" * 10] * 50
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(data))), pa.array(data, pa.binary())], ["id", "data"])
    found = list(repeated_text.slices([batch, batch.slice(0, 0)]))
    assert [x for part in found for x in part["id"].to_pylist()] == list(range(len(data)))
    assert all(len(part) == 1 or sum(map(len, filter(None, part["data"].to_pylist()))) <= 2 * repeated_text.BATCH_BYTES
               for part in found if b"y" * 900_000 not in part["data"].to_pylist())
    assert len(found) >= 5


def test_shared_ranks_equal_brute_force():
    draw = np.random.default_rng(3)
    ids = np.concatenate([draw.integers(-50, 50, 4000), [2**63 - 1, -2**63]])
    found = draw.integers(0, 3, 4002) << 32 | draw.integers(0, 2**32, 900)[draw.integers(0, 900, 4002)]
    owners = {}
    for number, rank in zip(ids.tolist(), found.tolist()):
        owners.setdefault(rank, []).append(number)
    packed = [repeated_text.packed_ranks(found[a:a + 1500], ids[a:a + 1500]) for a in range(0, 4002, 1500)]
    rows = [row for b in repeated_text.shared_ranks(packed, at_once=100) for row in zip(*(c.to_pylist() for c in b.columns))]
    assert Counter((i, r % 2**32) for i, ranks in rows for r in ranks) \
        == Counter((i, r % 2**32) for r, own in owners.items() if len(set(own)) > 1 for i in own)


def test_more_buckets_find_the_same_passages(docs, monkeypatch):
    rows = lambda: Counter((r.id, r.n_bytes, bytes(r.kept)) for r in repeated_text.remove_repeated(docs).collect())
    few = rows()
    monkeypatch.setattr(repeated_text, "BUCKET_RANKS", 100)
    assert rows() == few


def test_removed_passages_take_only_characters_cut_in_two(spark):
    # Invented texts; the first one holds a replacement character of its own.
    passage = "".join(chr(0xE0 + i % 23) + str(i) for i in range(40))
    texts = {1: f"odd \ufffd sign, ü{passage}ä", 2: f"my \ufffd text, ö{passage}ß ends"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, table, "").collect()}
    # The letters around the passage share their first byte with each other.
    assert found == {1: texts[1], 2: "my \ufffd text, ö ends"}


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(3, "http://a/\r\nb", "same"), (1, None, "same"), (2, "u", None), (5, "u", ""), (4, "é", "é" * 9000)],
                                  "page_id long, url string, html string")
    rows = {r.row_id: (r.record_type, r.first_id, r.payload_length, r.payload_digest) for r in warc.archive_round_trip(pages).collect()}
    same, empty = warc.digest(b"same"), warc.digest(b"")
    assert rows == {1: ("response", None, 4, same), 3: ("revisit", 1, 4, same), 2: ("response", None, 0, empty),
                    5: ("revisit", 2, 0, empty), 4: ("response", None, 18000, warc.digest("é".encode() * 9000))}
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_recovers_records_around_damage(packed):
    # Records deliberately corrupted for the test.
    plain = [warc.archive_record("response", f"urn:row:{i}", "u", warc.digest(b"p%d" % i), 2, b"p%d" % i, None, "2020-01-01T00:00:00Z")
             for i in range(5)]
    members = [warc.zlib.compress(x, wbits=31) for x in plain] if packed else plain
    damaged = bytearray(members[1])
    damaged[-6] ^= 0xFF
    data = b"junk" + members[0] + bytes(damaged) + members[2] + members[3][:-9] + members[4] + members[0][:20]
    found = list(warc.salvage(data))
    assert [x["headers"]["warc-record-id"] for *_, x in found if isinstance(x, dict)] == [f"<urn:row:{i}>" for i in (0, 2, 4)]
    gaps = [(a, b) for a, b, x in found if isinstance(x, str)]
    assert sum(b - a for a, b in gaps) == 4 + len(damaged) + len(members[3]) - 9 + 20
    assert [a for a, *_ in found] == [0, *(b for _, b, _ in found[:-1])] and found[-1][1] == len(data)


@pytest.mark.parametrize("bad", [0, 2, 4])
def test_salvage_goes_on_inside_a_member_of_several_records(bad):
    # One record deliberately corrupted for the test.
    plain = [warc.archive_record("response", f"urn:row:{i}", "u", warc.digest(b"p%d" % i), 2, b"p%d" % i, None, "2020-01-01T00:00:00Z")
             for i in range(5)]
    plain[bad] = plain[bad].replace(b"p%d\r\n" % bad, b"xx\r\n")
    data = zlib.compress(b"".join(plain), wbits=31)
    found = [x for *_, x in warc.salvage(data)]
    assert [x["headers"]["warc-record-id"] for x in found if isinstance(x, dict)] == [f"<urn:row:{i}>" for i in range(5) if i != bad]
    begin = sum(map(len, plain[:bad]))
    assert [(str(x), x.inner) for x in found if isinstance(x, str)] == [("block digest differs", (begin, begin + len(plain[bad])))]


@pytest.mark.parametrize("cut", [True, False])
def test_salvage_takes_the_records_before_a_members_damage(cut):
    # A stream deliberately cut or corrupted for the test.
    draw = random.Random(7)
    blocks = [draw.randbytes(9000) for _ in range(20)]
    plain = [warc.archive_record("response", f"urn:row:{i}", "u", warc.digest(x), len(x), x, None, "2020-01-01T00:00:00Z")
             for i, x in enumerate(blocks)]
    whole = bytearray(zlib.compress(b"".join(plain), wbits=31))
    data = bytes(whole[:100_000]) if cut else bytes(whole[:100_000] + bytes(40_000) + whole[140_000:])
    found = [x["headers"]["warc-record-id"] for *_, x in warc.salvage(data + warc.zlib.compress(plain[0], wbits=31)) if isinstance(x, dict)]
    assert found[:8] == [f"<urn:row:{i}>" for i in range(8)] and found[-1] == "<urn:row:0>"


def test_cached_words_have_the_tokenizers_own_ids():
    """Marks, case, suffixes and accents, with a cache so small that it forgets all the time."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read(), limit=8)
    texts = ["Don't, it's. DON'T! a_b A.B.C. (12,3) ,, 5% == a", "\u00c9t\u00e9, \u00e9. H\u0331, H\u0331 \u0130, x\u0301! \u0958, \u2014, \ufb01.", "", "a a, A, a"]
    found = packing.encode_documents(encoder, [t.encode() for t in texts], block_words=5)
    assert [x.tolist() for x in found] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_encoded_together_have_the_ids_of_the_whole_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    # Made up: special tokens, the divider itself, lone marks and spaces of other scripts.
    texts = ["a <|endoftext|> b", "<|endoftext|>, x<|ENDOFTEXT|>y", "q\x1fr \x1f s", ", ,, 3,5 é,!\u00a0,a", "", "don't\u3000stop"]
    for text, ids in zip(texts, packing.encode_documents(encoder, [x.encode() for x in texts]), strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_share_parts_and_every_plain_character_keeps_its_ids(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    characters = [chr(i) for i in range(0x21, 0x530)]
    texts = [f"a{c}b {c} '{c} 1{c}{c}s .{c.lower()}T" for c in characters] + ["Harbour, lights. don't"]
    for text, ids in zip(texts, packing.encode_documents(encoder, [x.encode() for x in texts]), strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    # Known words in capitals or with other marks around them need no encoding.
    monkeypatch.setattr(encoder, "learn", None)
    text = "HARBOUR. Lights, (harbour) Lights"
    assert next(packing.encode_documents(encoder, [text.encode()])).tolist() == encoder.tokenizer.encode(text).ids


def test_tokenizers_with_other_rules_encode_whole_words():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a": 1, "B,": 2, "b": 3}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    found = packing.encode_documents(packing.WordEncoder(tokenizer.to_str()), [b" a B,\nb", None, b"b, a"])
    assert [x.tolist() for x in found] == [[1, 2, 3], [], [0, 1]]


def test_classifier_samples_labels_beyond_its_bound(spark):
    """With more labels than the bound, a sample of them still tells the two kinds of made-up texts apart."""
    draw = random.Random(9)
    text = lambda good: " ".join("".join(draw.choice("abcde" if good else "vwxyz") for _ in range(5)) for _ in range(20))
    docs = spark.createDataFrame([(i, text(i % 2)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(500)], "doc_id long, quality long")
    model = quality_classifier.fit_quality(docs, labels, max_labels=120, max_rows=60)
    scores = {r.id: r.score for r in quality_classifier.score_quality(docs, model).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(500, 600))


@pytest.mark.parametrize("html, text", [
    ("<p title=it's>Said<p>Done</p>", "Said\nDone"),
    ("<p>Text<p title='a > b' class=x>More<a href=/x", "Text\nMore"),
    ("<div class=post><p>Text</div><div class=comment-list><p>I agree</div>", "Text"),
    ("<article><p>Text<section id=comments><article class=comment><p>I agree</article></section></article>", "Text"),
    ("<div class='post has-comments'><p>Text</div>", "Text"),
    ("<p>The text of the page<form action=/s><label>Your name</label></form>", "The text of the page"),
    ("<form id=aspnet><p>The text of the page</form><p>End", "The text of the page\nEnd"),
    ("<header><a>Home</a> / <a>Page 7</a></header><article><header><h1>Title</h1></header><p>Text</article>", "Title\nText"),
    ("<article><p>Text<div class=ad>Buy</div><p>More</article>", "Text\nMore"),
])
def test_markup_sets_text_aside(html, text):
    """Invented pages with comments, forms, headers and adverts in odd places."""
    assert "\n".join(x.text for x in page_text.page_lines(html) if not x.beside) == text


def test_shared_sentences_stay_and_copies_lose_their_menu(spark):
    """Invented pages: neighbours quote one sentence, and one page has more copies than a page has neighbours."""
    quote = "As the minister said on Monday"
    rows, wanted = [], {}
    for i in range(60):
        text = f"Story {0 if i < 30 else i} about a matter of its own"
        wanted[i] = f"{text}\n{quote}" if i in (40, 41) else text
        rows.append((i, f"http://news.example/{i:02}", wanted[i]))
    for wrap in ("<p>Home<p>All news<p>{}", "<p>Home<p>All news<article><p>{}</article>"):
        pages = spark.createDataFrame([(i, url, wrap.format(text.replace("\n", "<p>"))) for i, url, text in rows],
                                      "page_id long, url string, html string")
        assert {r.id: r.text for r in page_text.main_text(pages).collect()} == wanted
