"""Counts that chunks exchange, against plain counts of the whole corpus."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meteoflow.llm.chunks import in_chunks, received, total_counts


def keys_of(table: pa.Table, *found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in the texts as keys all over the 64-bit range; with an earlier result, only its keys."""
    numbers = np.array([int(x) for t in table["text"].to_pylist() for x in (t or "").split()], np.uint64)
    keys = numbers * np.uint64(0x9E3779B97F4A7C15)
    if found:
        keys = keys[np.isin(keys, found[0])]
    return keys, np.ones(len(keys), np.int64)


@pytest.mark.parametrize("count", [1, 2, 12])
def test_totals_of_all_chunks(spark, count):
    texts = [" ".join(str(n * n % 97 + 1 if n % 3 else 0) for n in range(i, 2 * i)) for i in range(40)] + ["", None, "5000"]
    chunks = in_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "text", count)
    rows = chunks.collect()
    own = {r.chunk: Counter() for r in rows}
    for r in rows:
        own[r.chunk].update(int(x) * 0x9E3779B97F4A7C15 % 2**64 for x in (r.text or "").split())
    whole = sum(own.values(), Counter())

    def check(result, least):
        found = {}
        table = result.toArrow()
        for chunk in set(table["chunk"].to_pylist()):
            keys, totals = received(table.filter(pa.compute.equal(table["chunk"], chunk)))
            found[chunk] = list(zip(keys.tolist(), totals.tolist(), strict=True))
        expected = {c: sorted((k, whole[k]) for k in keys if whole[k] >= least) for c, keys in own.items()}
        assert found == {c: pairs for c, pairs in expected.items() if pairs}
        assert sum(table["first"].to_pylist()) == sum(n >= least for n in whole.values())

    often = total_counts(chunks, keys_of, count, least=9)
    check(total_counts(chunks, keys_of, count), 1)
    check(often, 9)
    check(total_counts(chunks, keys_of, count, least=20, also=often), 20)
