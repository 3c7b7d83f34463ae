"""Storms against comparing every pair of readings."""

from __future__ import annotations

import random

import pytest

from meteoflow.operators.storms import storm_regions

from .readings_rows import epoch, frame, reading
from .test_nearest import distance, on_globe, scattered

T0 = epoch("2026-05-04 00:00:00")
SEVERE = ("Rain", "Thunderstorm", "Snow")


def by_all_pairs(rows: list[tuple], within: float = 500.0) -> dict[int, tuple]:
    """Storms of rows (seq, city, time, position, wind, condition), by merging every linked pair."""
    rows = [r for r in rows if r[5] in SEVERE and r[1] is not None and r[2] is not None and on_globe(r[3])]
    group = {r[0]: {r[0]} for r in rows}
    for i, a in enumerate(rows):
        for b in rows[:i]:
            if group[a[0]] is not group[b[0]] and abs(a[2] - b[2]) < 1800 and distance(a[3], b[3]) <= within:
                group[a[0]] |= group[b[0]]
                for seq in group[b[0]]:
                    group[seq] = group[a[0]]
    storms: dict[int, list] = {}
    for r in rows:
        storms.setdefault(min(group[r[0]]), []).append(r)
    return {
        storm: (
            min(r[2] for r in own), max(r[2] for r in own), min((r[2], r[0], r[1]) for r in own)[2],
            len({r[1] for r in own}), len(own), max((r[4] for r in own if r[4] is not None), default=None),
        )
        for storm, own in storms.items()
    }


def found(spark, rows: list[tuple], **options) -> dict[int, tuple]:
    made = [reading(s, c, t, wind_speed=w, condition=k, latitude=p[0], longitude=p[1]) for s, c, t, p, w, k in rows]
    out = storm_regions(frame(spark, made), **options).collect()
    storms = {r.storm_id: (int(r.started_at.timestamp()), int(r.ended_at.timestamp()), *r[3:]) for r in out}
    assert len(storms) == len(out)
    return storms


@pytest.mark.parametrize("kind, spread, within", [("everywhere", 20, 500.0), ("everywhere", 3, 1200.0), ("one region", 60, 20.0), ("date line", 30, 100.0)])
def test_storms_equal_comparing_all(spark, kind, spread, within):
    rng = random.Random(f"{kind}{spread}")
    places = scattered(rng, kind, 120) + [(90.0, 0.0), (90.0, 90.0), (0.0, 180.0), (0.0, -180.0), (None, 1.0), (91.0, 0.0)]
    rows = []
    for seq in rng.sample(range(10_000), 700):
        place = rng.randrange(len(places))
        when = rng.choice([None] + [T0 + rng.randrange(0, spread * 3600, 300)] * 20)
        city = rng.choice([None] + [f"c{place % 90}"] * 20)
        rows.append((seq, city, when, places[place], rng.choice([None, 1.0, 7.5]), rng.choice([*SEVERE, "Clear", None, "rain"])))
    expected = by_all_pairs(rows, within)
    assert found(spark, rows, within_km=within) == expected and 1 < len(expected) < len(rows)


def test_chains_and_limits(spark):
    # Made-up readings: a storm that moves on, one that comes 30 minutes after, and one too far away.
    rows = [
        (9, "West", T0, (0.0, 0.0), 3.0, "Rain"),
        (4, "Middle", T0 + 1799, (0.0, 4.4), None, "Snow"),
        (5, "East", T0 + 3598, (0.0, 8.8), 9.0, "Rain"),
        (6, "East", T0 + 3598 + 1800, (0.0, 8.8), None, "Rain"),
        (7, "Far", T0 + 3598, (0.0, 13.4), 1.0, "Rain"),
    ]
    assert found(spark, rows) == {
        4: (T0, T0 + 3598, "West", 3, 3, 9.0),
        6: (T0 + 5398, T0 + 5398, "East", 1, 1, None),
        7: (T0 + 3598, T0 + 3598, "Far", 1, 1, 1.0),
    }
    assert found(spark, [r for r in rows if r[5] == "Clear"]) == {}
