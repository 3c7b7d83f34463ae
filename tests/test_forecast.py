"""Forecasts: held-out accuracy on a series with a daily cycle, and a severe-weather chain."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from meteoflow.operators import forecast as FC

from .readings_rows import frame, reading

T0 = 1_704_067_200  # 2024-01-01 00:00 UTC


def _cycle(hour_index: int, base: float) -> float:
    return base + 6.0 * math.sin(2 * math.pi * (hour_index % 24) / 24) + 0.05 * hour_index


def test_forecast_beats_persistence_on_held_out_hours(spark):
    rows, seq = [], 0
    for h in range(24 * 5):
        for city, base in (("Oslo", 5.0), ("Dubai", 30.0)):
            for minute in (0, 20, 40):
                rows.append(reading(seq, city, T0 + 3600 * h + 60 * minute, _cycle(h, base)))
                seq += 1
    readings = frame(spark, rows)
    cutoff = T0 + 3600 * 24 * 4 + 3600 * 12
    forecasts = FC.temperature_forecast(readings, horizon_hours=6, as_of=cutoff)
    errors = FC.forecast_errors(forecasts, FC.hourly_series(readings)).collect()
    assert len(errors) == 12
    last = {r.city: r.temp for r in FC.hourly_series(readings, as_of=cutoff).where(F.col("hour_start") == cutoff - 3600).collect()}
    model = sum(r.abs_error for r in errors) / len(errors)
    naive = sum(abs(r.temp - last[r.city]) for r in errors) / len(errors)
    assert model < naive / 2


def test_severe_chain_probabilities(spark):
    end0 = dt.datetime(2024, 1, 1, 0, 30)
    rows = []
    for k in range(60):
        t = end0 + dt.timedelta(minutes=5 * k)
        rows.append((t, "Stormy", "Rain"))
        rows.append((t, "Sunny", "Clear"))
    summaries = spark.createDataFrame(rows, "window_end timestamp, city string, condition_main string")
    got = {r.city: r for r in FC.severe_weather_forecast(summaries).collect()}
    assert got["Stormy"].currently_severe and got["Stormy"].severe_expected
    assert got["Stormy"].p_severe_next_window > 0.9
    assert not got["Sunny"].severe_expected and got["Sunny"].p_severe_next_window < 0.1
    for r in got.values():
        assert 0.0 <= r.p_severe_next_window <= 1.0 and 0.0 <= r.p_severe_window_after <= 1.0


def test_backtest_reports_each_horizon(spark):
    rows, seq = [], 0
    for h in range(24 * 3):
        for minute in (0, 30):
            rows.append(reading(seq, "Oslo", T0 + 3600 * h + 60 * minute, _cycle(h, 5.0)))
            seq += 1
    cutoff = T0 + 3600 * 66
    got = {r.horizon_hours: r for r in FC.forecast_backtest(frame(spark, rows), None, cutoff).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert all(r.forecasts == 1 and r.mae >= 0 for r in got.values())


def test_severe_chain_matches_plain_python(spark):
    import random

    rnd = random.Random(9)
    end0 = dt.datetime(2024, 1, 1, 1, 0)
    rows = []
    for city in ("A", "B", "C", "D"):
        steps = rnd.randint(3, 40)
        for k in range(steps):
            if rnd.random() < 0.15:
                continue  # gaps: windows without a successor 30 minutes later
            cond = rnd.choice(["Rain", "Clear", "Clouds", "Snow", None])
            rows.append((end0 + dt.timedelta(minutes=5 * k), city, cond))
    summaries = spark.createDataFrame(rows, "window_end timestamp, city string, condition_main string")
    got = {r.city: r for r in FC.severe_weather_forecast(summaries, prior_strength=10.0).collect()}

    severe = {(c, t): cond in ("Rain", "Thunderstorm", "Snow") for t, c, cond in rows}
    counts = {}
    for (c, t), s in severe.items():
        nxt = severe.get((c, t + dt.timedelta(minutes=30)))
        if nxt is None:
            continue
        fs, ss, fc, cs = counts.get(c, (0, 0, 0, 0))
        counts[c] = (fs + s, ss + (s and nxt), fc + (not s), cs + ((not s) and nxt))
    tot = [sum(v[i] for v in counts.values()) for i in range(4)]
    p_ss = tot[1] / tot[0] if tot[0] else 0.5
    p_cs = tot[3] / tot[2] if tot[2] else 0.0
    newest = max(t for _, t in severe)
    for c in {c for _, c, _ in rows}:
        latest = max(t for (cc, t) in severe if cc == c)
        now = severe[(c, latest)]
        r = got[c]
        assert r.currently_severe == now
        fs, ss, fc, cs = counts.get(c, (0, 0, 0, 0))
        stay = (ss + 10 * p_ss) / (fs + 10)
        become = (cs + 10 * p_cs) / (fc + 10)
        # One step per window since the place's last one, up to the next window of all places.
        p1 = float(now)
        for _ in range(-((latest - newest) // dt.timedelta(minutes=30)) + 1):
            p1 = p1 * stay + (1 - p1) * become
        assert abs(r.p_severe_next_window - p1) < 1e-12
        assert abs(r.p_severe_window_after - (p1 * stay + (1 - p1) * become)) < 1e-12
