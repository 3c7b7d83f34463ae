"""The nearest place on the globe, against measuring every pair."""

from __future__ import annotations

import math
import random

import pytest

from meteoflow.operators.live import comfortable_alternatives
from meteoflow.operators.nearest import with_nearest


def distance(a: tuple, b: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def on_globe(p: tuple) -> bool:
    return None not in p and abs(p[0]) <= 90 and abs(p[1]) <= 180


def scattered(rng: random.Random, kind: str, n: int) -> list[tuple]:
    if kind == "everywhere":
        return [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(n)]
    if kind == "one region":
        return [(rng.gauss(48, 0.2), rng.gauss(11, 0.2)) for _ in range(n)]
    return [(rng.uniform(-5, 5), rng.choice([-1, 1]) * rng.uniform(178, 180)) for _ in range(n)]


@pytest.mark.parametrize("near", ["everywhere", "one region", "date line"])
@pytest.mark.parametrize("far", ["everywhere", "one region"])
def test_nearest_equals_measuring_all(spark, near, far):
    rng = random.Random(f"{near}{far}")
    searched = scattered(rng, near, 150) + [(90.0, 0.0), (-90.0, 5.0), (0.0, 180.0), (None, 1.0), (91.0, 0.0), (0.0, 181.0)]
    places = scattered(rng, far, 200) + searched[:5] + [(90.0, 30.0), (0.0, -180.0), (None, None), (95.0, 0.0)]
    rows = [(i, *p) for i, p in enumerate(searched)]
    names = [(f"p{i}", *p) for i, p in enumerate(places)]
    found = with_nearest(
        spark.createDataFrame(rows, "id long, latitude double, longitude double"),
        spark.createDataFrame(names, "place string, latitude double, longitude double"),
        "id",
        "place",
    ).collect()
    assert sorted(r.id for r in found) == list(range(len(rows)))
    position = dict((n, p) for n, *p in names)
    for r in found:
        own = searched[r.id]
        if not on_globe(own):
            assert (r.nearest, r.distance_km) == (None, None)
            continue
        least = min(distance(own, p) for p in places if on_globe(p) and p != own)
        assert r.distance_km == pytest.approx(least, abs=1e-6)
        assert distance(own, position[r.nearest]) == pytest.approx(least, abs=1e-6)


def test_alternatives(spark):
    # Places of one window, made up for the test.
    rows = [
        ("Storm", "Rain", 20.0, 10.0, 179.9),
        ("Across", "Clear", 20.0, 10.0, -179.9),
        ("Storm again", "Clear", 20.0, 10.0, 179.9),
        ("Twin B", "Clear", 20.0, 40.0, 0.0),
        ("Twin A", "Clear", 20.0, 40.0, 0.0),
        ("Hot", "Clear", 35.0, 10.0, 179.8),
        ("Nowhere", "Snow", 20.0, None, 0.0),
        ("North", "Snow", 0.0, 41.0, 0.0),
    ]
    schema = "city string, condition_main string, temperature double, latitude double, longitude double"
    summary = spark.createDataFrame(rows, schema).selectExpr("timestamp '2026-05-04 00:30:00' AS window_end", "50D AS humidity", "*")
    found = {r.city: (r.condition_main, r.alternative, r.distance_km and round(r.distance_km)) for r in comfortable_alternatives(summary).collect()}
    assert found == {"Storm": ("Rain", "Across", 22), "North": ("Snow", "Twin A", 111), "Nowhere": ("Snow", None, None)}
    dry = summary.where("condition_main != 'Clear'")
    assert {r.alternative for r in comfortable_alternatives(dry).collect()} == {None}
    assert comfortable_alternatives(summary.limit(0)).count() == 0
