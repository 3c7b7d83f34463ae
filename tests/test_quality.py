"""Quality reports against brute force on small rows, including odd ones."""

from __future__ import annotations

from meteoflow.operators import quality as Q

from .readings_rows import frame, reading


def test_late_audit_matches_running_watermark(spark):
    times = [1000, 2000, 1500, 3000, 1200, None, 2500, 1990, 4000, 3300]
    rows = [reading(seq, "Oslo", None if t is None else 1_700_000_000 + t) for seq, t in enumerate(times)]
    got = {r.seq: r.lateness_seconds for r in Q.late_reading_audit(frame(spark, rows), block_rows=3).collect()}
    expected, best = {}, None
    for seq, t in enumerate(times):
        if t is None:
            continue
        if best is not None and t < best - 600:
            expected[seq] = best - 600 - t
        best = t if best is None else max(best, t)
    assert got == expected


def test_duplicate_report_treats_nulls_as_equal(spark):
    rows = [
        reading(1, "Oslo", 1_700_000_000, None),
        reading(2, "Oslo", 1_700_000_000, None),
        reading(3, "Rome", 1_700_000_000, 10.0),
        reading(4, "Rome", 1_700_000_000, 11.0),
        reading(5, "Rome", 1_700_000_060, 11.0),
        reading(6, None, 1_700_000_000, 11.0),
        reading(7, None, 1_700_000_000, 11.0),
    ]
    got = {r.city: (r.copies, r.identical, r.first_seq, r.last_seq) for r in Q.duplicate_readings_report(frame(spark, rows)).collect()}
    assert got == {"Oslo": (2, True, 1, 2), "Rome": (2, False, 3, 4)}


def test_daily_summary_top_condition_ties_to_least(spark):
    rows = [
        reading(1, "Oslo", 1_700_000_000, condition="Rain"),
        reading(2, "Oslo", 1_700_000_100, condition="Clear"),
        reading(3, "Oslo", 1_700_000_200, condition=None),
        reading(4, "Rome", 1_700_000_200, condition=None),
    ]
    got = {r.city: (r.readings, r.top_condition) for r in Q.daily_city_summary(frame(spark, rows)).collect()}
    assert got == {"Oslo": (3, "Clear"), "Rome": (1, None)}
