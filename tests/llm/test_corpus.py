"""Corpus operators against brute-force versions on made-up documents with odd rows."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from meteoflow.llm import anchors, bitslice, lattice, linefreq, probminhash
from tests.llm.made_up import SCHEMA, WORD, documents, text, words

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


def test_covers_have_every_difference():
    for period, cover in anchors.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 8, 35])
def test_repeated_passages(docs, window):
    found = Counter()
    split = [WORD.findall(body or "") for _, body, *_ in documents()]
    for w in split:
        found.update(tuple(w[i : i + window]) for i in range(len(w) - window + 1))
    expected = Counter()
    for (key, text, *_), w in zip(documents(), split, strict=True):
        gone = set()
        for i in range(len(w) - window + 1):
            if found[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        left = [x for i, x in enumerate(w) if i not in gone]
        expected[key, text is None, len(w), len(gone), tuple(left)] += 1
    rows = anchors.remove_repeats(docs, "text", window).collect()
    assert Counter((r.row.c0, r.text is None, r.n_words, r.n_removed, tuple(WORD.findall(r.text or ""))) for r in rows) == expected


def test_line_rules(spark):
    rng = random.Random(8)
    own = [text(rng, 60).replace("\n", " ") for _ in range(8)]
    notice = "All 2024 rights reserved by the owner of this page and its many friends"
    rows = [(100 + i, f"{t}\n{notice.replace('2024', str(2000 + i)).upper()}", "en", "shared", 0) for i, t in enumerate(own)]
    rows += [(200 + i, f"{notice}\n" * 12 + f"word{i}", "en", "shared", 0) for i in range(2)]
    rows += [(300 + i, own[0] + " again" * (i % 2) + "\nonly in copies of one text", "en", "copies", 0) for i in range(9)]
    limits = linefreq.LineLimits(documents=5, share=0.0)
    judged = linefreq.judge_documents(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", "source", limits)
    found = {r.doc_id: r for r in judged.collect()}
    assert all(found[100 + i].boilerplate == [1] and found[100 + i].kept for i in range(8))
    assert all(not found[200 + i].kept for i in range(2))
    assert all(found[300 + i].boilerplate == [] and found[300 + i].kept for i in range(9))


def test_block_shared_by_unrelated_documents(spark):
    rng = random.Random(3)
    rows = []
    for host in range(12):
        block = " ".join(words(rng, 100))
        rows += [(100 * host + i, f"{' '.join(words(rng, 40))}\n{block}", "en", f"host{host}", 0) for i in range(60)]
    judged = linefreq.judge_documents(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", "source").collect()
    assert all(r.boilerplate == [1] and not r.kept for r in judged)


def test_copies_of_one_page_count_once(spark):
    rng = random.Random(6)
    notice = "the same notice below every page"
    own = [f"{' '.join(words(rng, 60))}\n{notice}" for _ in range(30)]
    rows = [(i, t, "en", "host", 0) for i, t in enumerate(own + own[:1] * 100)]
    limits = linefreq.LineLimits(share=0.5)
    judged = linefreq.judge_documents(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", "source", limits).collect()
    assert len(judged) == 130 and all(r.boilerplate == [1] and r.kept for r in judged)


def test_near_copies_are_no_boilerplate(spark):
    rng = random.Random(4)
    page = [" ".join(words(rng, 12)) for _ in range(20)]
    rows = []
    for i in range(300):
        lines = list(page)
        lines[i % 20] = " ".join([*words(rng, 3), *page[i % 20].split(" ")[3:]])
        rows.append((i, "\n".join(lines), "en", "host", 0))
    judged = linefreq.judge_documents(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", "source").collect()
    assert all(r.boilerplate == [] and r.kept for r in judged)


def test_line_measures(docs):
    judged = linefreq.judge_documents(docs, "doc_id", "text", "source")
    expected = Counter()
    for key, text, *_ in documents():
        text = text or ""
        w = WORD.findall(text)
        triples = Counter(zip(w, w[1:], w[2:], strict=False))
        covered = {i + j for i in range(len(w) - 2) for j in range(3) if triples[tuple(w[i : i + 3])] > 1}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        expected[key, len(w), sum(map(len, w)), symbols, sum(n - 1 for n in lines.values()), len(covered)] += 1
    rows = judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, rows)) == expected


def test_near_duplicate_classes(docs):
    rows = documents()
    sets = []
    for _, text, *_ in rows:
        w = WORD.findall(text or "")
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else {text or ""})
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    found = probminhash.near_duplicates(docs, "doc_id", "text").collect()
    assert Counter((r.doc_id, r.class_id) for r in found) == Counter((r[0], least[g]) for r, g in zip(rows, group, strict=True))
    kept = [r for r in found if r.keep]
    assert len({r.row_key for r in kept}) == len(set(group))


def test_near_copies_among_many_similar_texts(spark):
    rng = random.Random(9)
    form = words(rng, 30)
    own = [[*form, *words(rng, 10)] for _ in range(400)]
    rows = [(i, " ".join(w)) for i, w in enumerate(own)]
    rows += [(1000 + i, " ".join([*own[i][:-1], "changed"])) for i in range(0, 400, 50)]
    # With one register, unlike texts of the form share a bucket, where only a text and its changed copy are alike.
    how = probminhash.NearCopies(bands=1, rows=1)
    found = probminhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", how).collect()
    assert all(r.class_id == r.doc_id % 1000 for r in found)


def test_sketches_estimate_probability_jaccard():
    rng = np.random.default_rng(2)
    one, two = rng.integers(0, 2**63, 300).astype(np.uint64), rng.integers(0, 2**63, 100).astype(np.uint64)
    owner = np.repeat([0, 1], 300)
    holder, distinct = probminhash.sketch(owner, np.concatenate([one, one[:200], two]), 2, 4096)
    assert distinct.tolist() == [300, 300]
    assert abs((holder[0] == holder[1]).mean() - 200 / 400) < 0.04


def test_word_likelihood_adds_all_segmentations():
    pieces, weights = [b" ", b"a", b"b", b" a", b"ab", b" ab"], np.log([0.1, 0.2, 0.1, 0.2, 0.1, 0.3])
    model = lattice.PieceLattice(pieces, weights)
    data, length = np.frombuffer(b" ab a b", np.uint8), np.array([3, 2, 2])
    expected = [0.1 * 0.2 * 0.1 + 0.2 * 0.1 + 0.1 * 0.1 + 0.3, 0.2 + 0.1 * 0.2, 0.1 * 0.1]
    assert np.allclose(np.exp(model.likelihood(data, length)), expected)
    shares = model.expected(data, length, np.array([1, 0, 0]))
    assert math.isclose(shares[5], 0.3 / expected[0])


def test_document_scores(spark):
    rows = [(*r[:2], i % 4 > 0) for i, r in enumerate(documents())]
    docs = spark.createDataFrame(rows, "score long, text string, learn boolean")
    split = [[*WORD.findall((t or "").lower()), None] for _, t, _ in rows]
    counts = Counter(w for s, r in zip(split, rows, strict=True) if r[2] for w in s)
    total = sum(counts.values())
    found = Counter()
    for r in lattice.score_documents(docs, "text", "learn", PIECES).collect():
        assert r.score < 0 and math.isfinite(r.score) and r.train_tokens == total
        found[r.row.c0, r.n_tokens, r.n_known, round(r.base_score, 6)] += 1
    expected = Counter()
    for s, r in zip(split, rows, strict=True):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in s)
        expected[r[0], len(s), sum(counts[w] > 0 for w in s), round(base, 6)] += 1
    assert found == expected


def test_document_score_adds_all_segmentations(spark):
    texts = ["Banana ban", "ana\n\nna", "", None, "zß ban"]
    docs = spark.createDataFrame([(i, t, i != 1) for i, t in enumerate(texts)], "id long, text string, learn boolean")
    pieces, weights = lattice.train_pieces(docs.filter("learn"), "text", PIECES, 3)
    weight = dict(zip(pieces, np.exp(weights[:-1]), strict=True))
    assert math.isclose(np.exp(weights).sum(), 1)

    def likelihood(word: bytes) -> float:
        """Sum over every first piece of all that may follow."""
        return sum(weight.get(word[:n], 0) * likelihood(word[n:]) for n in range(1, len(word) + 1)) if word else 1.0

    for r in lattice.score_documents(docs, "text", "learn", PIECES, 3).collect():
        words = (texts[r.row.c0] or "").lower().split()
        assert math.isclose(r.score, (sum(math.log(likelihood(b" " + w.encode())) for w in words) + weights[-1]) / math.log(10))


def test_distinct_words_are_counted_whole(spark):
    rows = documents()
    docs = spark.createDataFrame([r[:2] for r in rows], "id long, text string").repartition(5)
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    expected = Counter((" " + w).encode() for r in rows for w in WORD.findall((r[1] or "").translate(fold)))
    assert {r.word and bytes(r.word): r.n for r in lattice.distinct_words(docs, "text").collect()} == {**expected, None: len(rows)}


def test_top_k_search(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, v) for i, v in enumerate(np.round(rng.normal(size=(300, 12)), 2).tolist())]
    vectors += [(300 + i, vectors[7][1]) for i in range(9)]
    odd = [(400, None), (401, [1.0, None] * 6), (402, [math.inf] * 12), (403, [math.nan] * 12), (404, []), (None, vectors[0][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, v array<double>")
    found = bitslice.top_k(table, table.filter("vec_id % 10 = 0"), "vec_id", "v", k=5).collect()
    values = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors}
    expected = []
    for q in (i for i in values if i % 10 == 0):
        best = sorted((-int(values[q] @ v), i) for i, v in values.items() if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert bitslice.top_k(table.limit(0), table, "vec_id", "v", k=5).count() == 0


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert anchors.remove_repeats(none, "text").count() == 0
    assert linefreq.judge_documents(none, "doc_id", "text", "source").count() == 0
    assert probminhash.near_duplicates(none, "doc_id", "text").count() == 0
    assert lattice.score_documents(none.selectExpr("doc_id", "text", "true AS learn"), "text", "learn", PIECES).count() == 0


def test_search_over_many_blocks_moves_rows_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(bitslice, "BLOCK_ROWS", 60)
    monkeypatch.setattr(bitslice, "QUERIES_TOGETHER", 20)
    values = np.random.default_rng(3).integers(-128, 128, (200, 8))
    table = spark.createDataFrame([(i, v) for i, v in enumerate((values / 256).tolist())], "vec_id long, v array<double>")
    best = bitslice.top_k(table, table.filter("vec_id % 4 = 0"), "vec_id", "v", k=3)
    # No record holds a whole block, which would outgrow the memory of a task that gets many copies.
    assert "FlatMapGroupsInArrow" not in best._jdf.queryExecution().executedPlan().toString()
    expected = set()
    for query in range(0, 200, 4):
        ranked = sorted((-int(values[query] @ values[i]), i) for i in range(200) if i != query)[:3]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)}
    assert {tuple(r) for r in best.collect()} == expected
