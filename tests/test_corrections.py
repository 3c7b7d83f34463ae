"""Corrections of windows that closed before all their readings had arrived."""

from __future__ import annotations

from meteoflow.operators.corrections import append_corrections, late_window_corrections, read_corrections
from meteoflow.operators.history import alert_threshold_sweep

from .readings_rows import epoch, frame, reading

T0 = epoch("2026-05-04 00:00:00")


def rows_of(table):
    return {(int(r.window_end.timestamp() - T0) // 60, r.city): tuple(r)[2:] for r in table.collect()}


def test_reruns_repeat_nothing(spark, tmp_path):
    path = str(tmp_path / "corrections")
    first = [
        reading(1, "A", T0 + 60, 20.0),
        # Moves time on to minute 25, so that windows up to minute 15 are closed.
        reading(2, None, T0 + 25 * 60),
        reading(3, "A", T0 + 120, 30.0, condition="Rain"),
    ]
    for _ in range(2):
        append_corrections(late_window_corrections(frame(spark, first), block_rows=2), path)
    found = rows_of(read_corrections(spark, path))
    assert found == {(m, "A"): (1, "Comfortable", 20.0, "Severe Weather", 25.0, 50.0, 1.0, "Rain", True) for m in (5, 10, 15)}
    assert spark.read.parquet(path).count() == 3

    more = [*first, reading(4, "A", T0 + 5 * 60, 40.0, condition=None), reading(5, "B", T0, 20.0)]
    for _ in range(2):
        append_corrections(late_window_corrections(frame(spark, more), block_rows=2), path)
    found = rows_of(read_corrections(spark, path))
    assert {k: v[0] for k, v in found.items()} == {(5, "A"): 1, (10, "A"): 2, (15, "A"): 2, (5, "B"): 1, (10, "B"): 1, (15, "B"): 1}
    assert found[10, "A"][1:5] == ("Comfortable", 20.0, "Severe Weather", 30.0)
    # Nothing was published of B, as its only reading came late.
    assert found[5, "B"] == (1, None, None, "Comfortable", 20.0, 50.0, 1.0, "Clear", True)
    assert spark.read.parquet(path).count() == 3 + 2 + 3


def test_sweep_counts_limits_strictly(spark):
    rows = [("Clear", 28.0, 75.0), ("Clear", 28.1, 0.0), ("Clear", 18.0, 75.5), ("Clear", 17.9, 99.0), ("Rain", 40.0, 99.0), ("rain", 20.0, 0.0)]
    clean = spark.createDataFrame(rows, "condition_main string, temperature double, humidity double")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in alert_threshold_sweep(clean, [28, 30], [18, 10, 18], [75]).collect()}
    assert found == {(28, 18, 75): (1, 1, 1, 1, 2), (28, 10, 75): (1, 1, 0, 2, 2), (30, 18, 75): (1, 0, 1, 1, 3), (30, 10, 75): (1, 0, 0, 2, 3)}
    assert {tuple(r)[3:] for r in alert_threshold_sweep(clean.limit(0)).collect()} == {(0, 0, 0, 0, 0)}
