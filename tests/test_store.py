"""The merge store: batching does not matter and re-running a batch changes nothing."""

from __future__ import annotations

import random

from meteoflow.operators.store import merge_into_store, read_store

from .readings_rows import frame, reading


def _rows():
    rnd = random.Random(11)
    rows = []
    for seq in range(300):
        city = rnd.choice(["Oslo", "Dubai", "Malé", "Malé", None])
        ts = rnd.choice([1_700_000_000 + 300 * rnd.randint(0, 40), None])
        rows.append(reading(seq, city, ts, temperature=float(rnd.randint(0, 30))))
    return rows


def _expected(rows):
    best = {}
    for r in rows:
        if r[0] is None or r[12] is None:
            continue
        k = (r[0], r[12])
        if k not in best or r[14] > best[k][14]:
            best[k] = r
    return sorted(best.values(), key=lambda r: r[14])


def _merge_in(spark, tmp_path, batches, name):
    store = str(tmp_path / name / "store")
    for i, rows in enumerate(batches):
        merge_into_store(spark, frame(spark, rows), store, str(tmp_path / name / f"stage-{i}"))
    return sorted(map(tuple, read_store(spark, store).collect()), key=lambda r: r[14])


def test_merge_equals_latest_per_key_for_any_batching(spark, tmp_path):
    rows = _rows()
    expected = _expected(rows)
    assert _merge_in(spark, tmp_path, [rows], "one") == expected
    thirds = [rows[:100], rows[100:200], rows[200:]]
    assert _merge_in(spark, tmp_path, thirds, "thirds") == expected
    rerun = [rows[:150], rows[150:], rows[150:]]
    assert _merge_in(spark, tmp_path, rerun, "rerun") == expected
