"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math
import random
from collections import Counter

from meteoflow.operators import approx as A

from .readings_rows import frame, reading


def _skewed_rows(n=4000):
    rnd = random.Random(5)
    rows = []
    for seq in range(n):
        # One place holds about a third of the rows; the rest are spread thin.
        city = "Dubai" if rnd.random() < 0.33 else rnd.choice([f"P{i}" for i in range(150)] + [None])
        t = None if rnd.random() < 0.05 else float(rnd.randint(-100, 400)) / 10
        rows.append(reading(seq, city, 1_700_000_000 + 37 * seq, temperature=t))
    return rows


def test_quantiles_are_observed_values_within_rank_error(spark):
    rows = _skewed_rows()
    got = {r.city: r for r in A.temperature_quantiles(frame(spark, rows)).collect()}
    by_city = {}
    for r in rows:
        if r[0] is not None and r[3] is not None:
            by_city.setdefault(r[0], []).append(r[3])
    assert set(got) == set(by_city)
    for city, values in by_city.items():
        values.sort()
        n = len(values)
        g = got[city]
        assert g.n == n and g.p10 <= g.p50 <= g.p90
        for q, v in ((0.1, g.p10), (0.5, g.p50), (0.9, g.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_cover_every_big_place(spark):
    rows = _skewed_rows()
    counts = Counter(r[0] for r in rows if r[0] is not None)
    n = sum(counts.values())
    got = {r.city: r for r in A.heavy_hitter_cities(frame(spark, rows)).collect()}
    for city, c in counts.items():
        if c >= 0.01 * n:
            assert city in got
        if c < 0.005 * n:
            assert city not in got
    for city, r in got.items():
        assert abs(r.est_rows - counts[city]) <= 0.005 * n
        assert abs(r.share - r.est_rows / n) < 1e-12


def test_daily_distinct_within_five_percent(spark):
    rows = _skewed_rows()
    got = A.daily_distinct_cities(frame(spark, rows)).collect()
    days = {}
    for r in rows:
        day = r[12] // 86400
        days.setdefault(day, [0, set()])
        days[day][0] += 1
        if r[0] is not None:
            days[day][1].add(r[0])
    assert len(got) == len(days)
    for g in got:
        count, cities = days[(g.day.toordinal() - 719163)]
        assert g.readings == count
        assert abs(g.distinct_cities - len(cities)) <= 0.05 * len(cities)


def test_approx_quadrants_only_differ_near_the_median(spark):
    rnd = random.Random(2)
    vols = [(f"C{i}", rnd.choice([None, round(rnd.random() * 10, 2)]), round(rnd.random() * 20, 2)) for i in range(400)]
    df = spark.createDataFrame(vols, "city string, temp_volatility double, humidity_volatility double")
    got = {r.city: r for r in A.approx_risk_quadrants(df).collect()}
    temps = sorted(v for _, v, _ in vols if v is not None)
    k = len(temps)
    exact = (temps[(k - 1) // 2] + temps[k // 2]) / 2
    for city, t, _ in vols:
        r = got[city]
        if t is None:
            assert r.temp_risk is None
            continue
        exact_label = "high" if t > exact else "low"
        if r.temp_risk != exact_label:
            # Allowed only for values between the exact and the estimated median.
            assert abs(temps.index(t) - k / 2) <= 0.01 * k + 2
