"""Reports over a handful of readings, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteoflow.operators import backfill, explore, history, quality

from .readings_rows import frame, reading


def at(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        reading(1, "Oslo", "2026-05-04 10:07:00", temperature=10.0, humidity=40, wind_speed=3.0),
        reading(2, "Bali", "2026-05-04 09:00:00", temperature=30.0, humidity=80, wind_speed=None),
        reading(3, "Oslo", "2026-05-03 23:59:59", temperature=14.0, humidity=None, wind_speed=5.0),
        reading(4, "Cairo", None, temperature=25.0),
        reading(5, None, "2026-05-01 00:00:00", temperature=1.0),
        reading(6, "Lima", "2026-05-04 11:00:00", temperature=None),
    ]
    return frame(spark, rows)


def test_places_in_order_of_appearance(readings):
    rows = explore.distinct_cities_first_seen(readings).orderBy("position").collect()
    assert [(r.city, r.first_seq) for r in rows] == [("Oslo", 3), ("Bali", 2), ("Lima", 6), ("Cairo", 4)]


def test_comparison_series_of_the_first_three_places(readings):
    rows = explore.city_comparison_series(readings).orderBy("position").collect()
    assert [(r.city, r.seq, r.hour_of_day) for r in rows] == [("Oslo", 3, 23), ("Bali", 2, 9), ("Oslo", 1, 10), ("Lima", 6, 11)]


def test_mean_temperature_with_interval(readings):
    rows = {r.city: r for r in explore.mean_temperature(readings).collect()}
    assert set(rows) == {"Oslo", "Bali", "Cairo"}
    # Mean 12, sample deviation sqrt(8), two readings: 1.96 * sqrt(8) / sqrt(2) = 3.92.
    assert rows["Oslo"].mean_temperature == 12.0 and rows["Oslo"].ci_low == pytest.approx(8.08) and rows["Oslo"].ci_high == pytest.approx(15.92)
    assert rows["Bali"].ci_low is None


def test_wind_against_humidity(readings):
    rows = explore.wind_humidity_points(readings, ["Oslo", "Bali"]).collect()
    assert sorted(map(tuple, rows)) == [(1, "Oslo", 3.0, 40), (2, "Bali", None, 80), (3, "Oslo", 5.0, None)]


def test_time_columns(readings):
    row = explore.time_columns(readings).where("seq = 1").first()
    assert row.readable == "2026-05-04 10:07:00" and (row.hour, row.day_of_week) == (10, 0)
    assert row.floor_5min.strftime("%H:%M") == "10:05" and row.floor_15min.strftime("%H:%M") == "10:00"


def test_temperature_trends(spark):
    times = [("B", "2025-06-01 12:30"), ("A", "2025-06-01 12:30"), ("A", "2025-05-31 00:00")]
    rows = spark.createDataFrame([(c, t, 20.0, 50.0) for c, t in times], "city string, t string, temperature double, humidity double")
    trends = history.temperature_trends(rows.withColumn("event_time", F.to_timestamp("t"))).orderBy("position").collect()
    assert [(r.city, r.hour_of_day, r.day_of_week) for r in trends] == [("A", 0, 5), ("A", 12, 6), ("B", 12, 6)]


def test_poll_coverage(spark, readings):
    places = spark.createDataFrame([(1, "Oslo", True), (2, "oslo", True), (3, "Bali", False)], "place_id long, query_name string, active boolean")
    rows = quality.poll_coverage(places, readings).orderBy("place_id").collect()
    assert [(r.readings, r.silent) for r in rows] == [(2, False), (0, True), (1, False)]
    assert rows[0].last_event_time.strftime("%d %H:%M") == "04 10:07"


def test_response_summary(spark):
    answers = [(200, '{"name":"A"}'), (200, "{}"), (200, '{"name":"A"} junk'), (404, '{"cod":404}'), (503, None)]
    rows = [(7, status, body, at(f"2026-05-04 10:0{i}")) for i, (status, body) in enumerate(answers)]
    summary = quality.response_status_summary(spark.createDataFrame(rows, "place_id long, status int, body string, requested_at timestamp")).first()
    assert tuple(summary)[:6] == (7, 5, 1, 1, 1, 0.2)


def test_alert_history(spark):
    windows = [("Oslo", 10.0, "Clear", 0), ("Oslo", 12.0, "Clear", 5), ("Oslo", 12.0, "Rain", 10)]
    rows = [(c, t, 50.0, cond, at(f"2026-05-04 10:{m:02}")) for c, t, cond, m in windows]
    table = spark.createDataFrame(rows, "city string, temperature double, humidity double, condition_main string, window_end timestamp")
    found = {r.flag: (r.windows, r.first_window_end.minute, r.last_window_end.minute) for r in backfill.alert_history(table).collect()}
    assert found == {"Cold": (2, 0, 5), "Severe Weather": (1, 10, 10)}


def test_clear_ratio_of_each_summary(spark):
    summary = spark.createDataFrame([("Oslo", 1), ("Bali", 2)], "city string, total_observations long")
    ratios = spark.createDataFrame([("Oslo", 0.25), ("Lima", 1.0)], "city string, clear_weather_ratio double")
    assert sorted(map(tuple, history.attach_clear_ratio(summary, ratios).collect())) == [("Bali", 2, None), ("Oslo", 1, 0.25)]
