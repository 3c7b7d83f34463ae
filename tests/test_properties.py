"""Properties: exact round trips, and results independent of input order and partitioning."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from meteoflow.operators import backfill as B
from meteoflow.operators import history as H
from meteoflow.operators import live as L
from meteoflow.sources.history_csv import read_history_csv, write_history_csv
from meteoflow.sources.tables import read_history_table, read_readings

from .compare import normalise


def _same(a, b):
    assert normalise(map(tuple, a.collect())) == normalise(map(tuple, b.collect()))


def test_export_reads_back_to_the_readings_values(spark, odd, tmp_path):
    readings = read_readings(spark, odd)
    path = str(tmp_path / "export")
    write_history_csv(H.history_export_rows(readings), path)
    typed = H.coerce_types(read_history_csv(spark, path))
    expected = readings.where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    got = Counter(
        (r.city, r.temperature, r.humidity, r.wind_speed, r.visibility, r.condition_desc) for r in typed.collect()
    )
    want = Counter(
        (
            r.city,
            r.temperature,
            None if r.humidity is None else float(r.humidity),
            r.wind_speed,
            None if r.visibility is None else float(r.visibility),
            r.condition_desc,
        )
        for r in expected.collect()
    )
    assert got == want


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: L.window_summary(df),
        lambda df: L.live_weather_map(df),
        lambda df: L.top_cities(L.with_activity_points(L.window_summary(df))),
        lambda df: B.sliding_window_summaries(df),
    ],
    ids=["window_summary", "live_map", "top_cities", "sliding_windows"],
)
def test_live_results_ignore_input_order(spark, odd, operator):
    readings = read_readings(spark, odd)
    shuffled = readings.repartition(7).orderBy(F.rand(3))
    _same(operator(readings), operator(shuffled))


def test_cleaning_ignores_input_order(spark, odd):
    raw = read_history_table(spark, odd)
    _same(H.city_volatility(H.clean_history(raw)), H.city_volatility(H.clean_history(raw.repartition(5).orderBy(F.rand(1)))))


def test_scores_stay_in_range_and_one_flag_per_place(spark, odd):
    summary = L.window_summary(read_readings(spark, odd))
    scored = L.with_discomfort_flag(L.with_activity_points(summary))
    for r in scored.collect():
        assert 0 <= r.outdoor_points <= 100 and 0 <= r.leisure_points <= 100
        assert r.beach_points is None or 0 <= r.beach_points <= 100
    assert scored.groupBy("city").count().where("count != 1").count() == 0


def test_preview_returns_unchanged_distinct_rows(spark, odd):
    from meteoflow.operators import explore as X

    readings = read_readings(spark, odd)
    total = readings.count()
    for n in (0, 8, total + 5):
        rows = X.preview(readings, n).collect()
        assert len(rows) == min(n, total)
        assert len({r.seq for r in rows}) == len(rows)
        if rows:
            cols = ["city", "temperature", "humidity", "wind_speed", "condition_main", "timestamp_readable", "seq"]
            seqs = [r.seq for r in rows]
            full = {r.seq: tuple(r) for r in readings.select(*cols).where(F.col("seq").isin(seqs)).collect()}
            assert all(tuple(r) == full[r.seq] for r in rows)
