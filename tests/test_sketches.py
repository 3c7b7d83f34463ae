"""Percentiles from stored daily sketches, against the exact ranks of the observations."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import pytest

from meteoflow.operators import sketches as K
from meteoflow.plans.approx import temperature_sketch_store
from meteoflow.session import scratch_path, use_utc

SCHEMA = "city string, event_time timestamp, temperature double"
START = datetime(2025, 1, 30)


def observations(n: int, days: int, seed: int) -> list[tuple]:
    """Most rows are of one place; some lack a field."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        city = rng.choice(["Dubai", "Dubai", "Dubai", "Oslo", "Malé", None])
        when = START + timedelta(seconds=i * days * 86400 // n)
        rows.append((city, when if i % 50 else None, rng.choice([None, float("nan"), *[round(rng.gauss(20, 9), 1)] * 20])))
    return rows


def by_range(rows: list[tuple], ranges: list[tuple[date, date]]) -> dict[tuple, list[float]]:
    found: dict[tuple, list[float]] = {}
    for city, when, t in rows:
        if city is not None and when is not None and t is not None and t == t:
            for first, last in ranges:
                if first <= when.date() <= last:
                    found.setdefault((city, first, last), []).append(t)
    return found


def check(result, rows, ranges):
    expected = by_range(rows, ranges)
    got = {(r.city, r.first_day, r.last_day): r for r in result.collect()}
    assert set(got) == set(expected)
    for key, values in expected.items():
        values.sort()
        r, n = got[key], len(values)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert v in values
            assert bisect_left(values, v) - 0.01 * n - 1 <= q * n <= bisect_right(values, v) + 0.01 * n + 1


def test_ranges_from_a_store_that_is_extended_and_corrected(spark):
    use_utc(spark)
    rows = observations(30_000, 12, 3)
    day = [START.date() + timedelta(days=i) for i in range(20)]
    ranges = [(day[0], day[11]), (day[2], day[5]), (day[4], day[4]), (day[5], day[19]), (day[15], day[19])]
    path = scratch_path(spark, "sketches_test")

    def write(part):
        K.store_sketches(spark.createDataFrame(part, SCHEMA).repartition(5), path)

    write([r for r in rows if r[1] is None or r[1].date() <= day[6]])
    write([r for r in rows if r[1] and r[1].date() > day[6]])
    check(K.range_quantiles(K.read_sketches(spark, path), ranges), rows, ranges)

    # One day is corrected, and written twice.
    rows = [(c, w, t if t is None or w is None or w.date() != day[4] else t + 100) for c, w, t in rows]
    for _ in range(2):
        write([r for r in rows if r[1] and r[1].date() == day[4]])
    check(K.range_quantiles(K.read_sketches(spark, path), ranges), rows, ranges)


def test_only_days_of_the_ranges_are_read(spark):
    path = scratch_path(spark, "sketches_test")
    K.store_sketches(spark.createDataFrame(observations(500, 9, 1), SCHEMA), path)
    found = K.range_quantiles(K.read_sketches(spark, path), [(date(2025, 2, 1), date(2025, 2, 2))])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2025-02-01" in plan


def test_nothing_to_summarise(spark):
    assert K.daily_sketches(spark.createDataFrame([("Oslo", START, None), (None, START, 1.0)], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        K.range_quantiles(spark.createDataFrame([], K.SKETCH_SCHEMA), [])


def test_job_covers_the_trailing_periods(spark, sf001):
    rows = temperature_sketch_store(spark, sf001).collect()
    assert {(r.last_day - r.first_day).days + 1 for r in rows} == {7, 30, 90, 365}
    assert len({r.last_day for r in rows}) == 1
    assert all(r.n > 0 and r.p10 <= r.p50 <= r.p90 for r in rows)
