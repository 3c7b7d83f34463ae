"""Newest readings before a moment and filled hourly series, on small cases and against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from meteoflow.operators.series import hourly_series, with_latest_before

from .readings_rows import epoch, frame, reading

T0 = epoch("2026-05-04 00:00:00")


def test_latest_before_equals_looking_at_all(spark):
    rng = random.Random(2)
    cities = ["Dubai"] * 8 + ["Oslo", None]
    rows = [reading(i, rng.choice(cities), rng.choice([None, T0 + rng.randrange(0, 40_000, 60)]), float(i)) for i in range(600)]
    moments = [(i, rng.choice([*cities, "Nowhere"]), T0 + rng.randrange(-5000, 90_000, 30)) for i in range(300)] + [(999, "Oslo", None)]
    asked = spark.createDataFrame(moments, "id long, place string, t long").select("id", "place", F.timestamp_seconds("t").alias("seq"))
    for minutes in (5, 60, 100_000):
        found = with_latest_before(asked, frame(spark, rows), "place", "seq", ("temperature",), minutes).collect()
        expected = {}
        for i, place, t in moments:
            earlier = [(r[12], r[14]) for r in rows if place and t and r[0] == place and r[12] is not None and r[12] <= t]
            expected[i] = float(max(earlier)[1]) if earlier else None
        assert {r.id: r.latest and r.latest.temperature for r in found} == expected and len(found) == len(moments)


def test_gaps_of_a_day_are_filled(spark):
    hour = 3600
    rows = [
        reading(1, "A", T0 + 5, 10.0, None, 1.0),
        reading(2, "A", T0 + 600, 20.0, 40, 1.0),
        reading(3, "A", T0 + 3 * hour, None, 70, 1.0),
        reading(4, "A", T0 + 5 * hour, 25.0, 70, 1.0),
        reading(5, "A", T0 + 29 * hour, 25.0, None, 5.0),
        reading(6, "A", T0 + 54 * hour, 1.0, 50, 1.0),
        reading(7, None, T0, 1.0),
        reading(8, "B", None, 1.0),
        reading(9, "B", T0, None, 1),
    ]
    found = {(r.city, int(r.hour.timestamp() - T0) // hour): tuple(r)[2:] for r in hourly_series(frame(spark, rows)).collect()}
    assert sorted(found) == [("A", h) for h in [*range(30), 54]] + [("B", 0)]
    assert found["A", 0] == (2, 15.0, 40.0, 1.0, False)
    assert found["A", 1] == (0, 17.0, 50.0, 1.0, True)
    assert found["A", 3] == (1, 21.0, 70.0, 1.0, True)
    # The humidity after hour 5 is known again at hour 54, which is too far.
    assert found["A", 17] == (0, 25.0, None, 3.0, True)
    assert found["A", 29] == (1, 25.0, None, 5.0, False)
    assert found["B", 0] == (1, None, 1.0, 1.0, False)
    assert hourly_series(frame(spark, rows[6:8])).count() == 0
