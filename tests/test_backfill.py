"""The work on all windows of history is spread over tasks that stay small."""

from __future__ import annotations

import re

import pytest

from meteoflow.operators import backfill as B
from meteoflow.operators.corrections import late_window_corrections

from .readings_rows import epoch, frame, reading

START = epoch("2024-03-01 10:00:00")
JOBS = {
    "summaries": B.sliding_window_summaries,
    "corrections": late_window_corrections,
    "alerts": lambda rows: B.alert_history(B.sliding_window_summaries(rows)),
    "activities": lambda rows: B.activity_rank_history(B.sliding_window_summaries(rows)),
}


@pytest.mark.parametrize("job", JOBS)
def test_tasks_grow_with_the_rows(spark, monkeypatch, job):
    monkeypatch.setattr(B, "ROWS_PER_TASK", 10)
    rows = frame(spark, [reading(i, "Oslo", START + 300 * i) for i in range(95)])
    plan = JOBS[job](rows)._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\(city#\d+, stretch#\d+L?, (\d+)\)", plan)) == {"10"}


def test_windows_across_stretches_are_whole_and_come_once(spark):
    times = [START + 300 * i for i in range(2 * B.STRETCH)]
    found = B.sliding_window_summaries(frame(spark, [reading(i, "Oslo", t, float(i)) for i, t in enumerate(times)])).collect()
    expected = {}
    for end in range(START + 300, times[-1] + 1801, 300):
        held = [i for i, t in enumerate(times) if end - 1800 <= t < end]
        expected[end] = sum(held) / len(held)
    assert len(found) == len(expected)
    assert {int(r.window_end.timestamp()): r.temperature for r in found} == pytest.approx(expected)
