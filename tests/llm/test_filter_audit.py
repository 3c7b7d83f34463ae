"""Removals under every order of the filters, against running each order."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict

import numpy as np

from meteoflow.llm import filteraudit
from tests.llm.made_up import SCHEMA, WORD, documents


def failed(body: str, is_copy: bool) -> set[str]:
    words = WORD.findall(body)
    conditions = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", body)) > 10 * len(body),
        "D": bool(re.search("[#$%&*|]", body)),
        "E": is_copy,
    }
    return {f for f, fails in conditions.items() if fails}


def run_orders(parts: dict[str, list[tuple[set[str], bool, bool]]]) -> dict[tuple, tuple]:
    """Apply the filters in every order, document by document."""
    expected = {}
    for part, docs in parts.items():
        removed_by = Counter()
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                failing = sum(f in d[0] for d in docs)
                alone = sum(d[0] == {f} for d in docs)
                expected[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), alone, sum(d[1] for d in gone), sum(d[2] for d in gone)]
                removed_by[f] += len(gone)
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return {k: tuple(v) for k, v in expected.items()}


def test_intervals_cover_every_order_that_removes():
    mask, step, start, end = filteraudit.removal_intervals(4)
    covered = Counter((m, s, r) for m, s, a, b in zip(mask, step, start, end, strict=True) for r in range(a, b))
    for rank, order in enumerate(itertools.permutations(range(4))):
        for m in range(16):
            first = next((i for i, f in enumerate(order) if m >> f & 1), None)
            assert [covered[m, s, rank] for s in range(4)] == [int(s == first) for s in range(4)]


def test_removals_add_up():
    counts = np.random.default_rng(1).integers(0, 9, (32, 1))
    assert (filteraudit.removals(counts).sum(axis=0)[:, 0] == counts[1:].sum()).all()


def test_audit_equals_running_every_order(spark):
    rows = [(*r[:2], "de" if (r[0] or 0) % 3 else r[2], *r[3:]) for r in documents()[:-3]]
    rows += [(500 + i, t, None, "host", 0) for i, t in enumerate(["SHOUTING " * 120, "one & two", rows[3][1], None, ""])]
    marks = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 60, 2)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    found = filteraudit.audit_filters(docs, labels, "doc_id", "text", "lang").collect()

    first: dict[str, int] = {}
    for r in sorted(rows):
        first.setdefault(r[1] or "", r[0])
    known = {i: (q == 1, t == 1) for i, q, t in marks}
    parts = defaultdict(list)
    for i, body, lang, *_ in rows:
        parts[lang or ""].append((failed(body or "", first[body or ""] < i), *known.get(i, (False, False))))
    expected = run_orders(parts)
    assert len(found) == len(expected) == 600 * len(parts)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected


def test_repeated_rows_and_missing_keys(spark):
    """Of rows that repeat a document one passes the filter of copies; a NULL key is the smallest."""
    body = " ".join(f"w{i}" for i in range(120))
    docs = spark.createDataFrame([(1, body, "en"), (1, body, "en"), (None, body, "de")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    found = filteraudit.audit_filters(docs, labels, "doc_id", "text", "lang").filter("filter_order = 'EABCD' AND step = 1")
    assert {r.part: (r.kept, r.removed, r.good_lost) for r in found.collect()} == {"en": (0, 2, 2), "de": (1, 0, 0)}
    assert filteraudit.audit_filters(docs.limit(0), labels, "doc_id", "text", "lang").count() == 0
