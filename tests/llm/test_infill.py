"""Fill-in-the-middle examples against plain slicing, and back to the texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from meteoflow.llm import infill
from meteoflow.llm.textscan import text_slices
from tests.llm.made_up import SCHEMA, documents

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = ["", " ", "\n\t", "é", " é ü  ", "a<P>b", "ends with <", "<S", "S> x", "　 wide　space ", "😀 😀😀\r\n"]


def expected_row(key: int | None, text: str | None) -> tuple:
    text = text or ""
    parts = UNIT.findall(text)
    n = len(parts)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return key, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    if h[3] % 100 < 80:
        return key, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_skip_lists_find_every_rank():
    texts = ODD + ["word " * n for n in (1, 8, 9, 64, 65, 700)]
    for part in text_slices(pa.array(texts, pa.string()), limit=200):
        points, first = infill.units(part)
        for stride in (2, 8):
            lists = infill.SkipLists(points, first, stride)
            for i in range(len(part)):
                parts = UNIT.findall(texts[part.row + i])
                ranks = np.arange(len(parts) + 1)
                places = [sum(map(len, parts[:r])) for r in ranks]
                assert lists.locate(np.full(len(ranks), i), ranks).tolist() == places


def test_examples_and_restored_texts(spark):
    rows = [(1000 + 20 * i + j, t, None, None, None) for i, t in enumerate(ODD) for j in range(20)] + documents()
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "form").withColumnRenamed("source", "output")
    examples = infill.fill_in_middle(docs, "doc_id", "text")
    found = examples.withColumn("back", infill.restore_text(examples.form, examples.output)).collect()
    assert Counter(tuple(r)[:-1] for r in found) == Counter(expected_row(*r[:2]) for r in rows)
    assert Counter((r.doc_id, r.back) for r in found) == Counter((r[0], r[1] or "") for r in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.limit(0), "doc_id", "text").count() == 0
