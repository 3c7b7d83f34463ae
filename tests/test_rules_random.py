"""Scores, flags and colours of single readings, worked out by hand from the rules' thresholds."""

from __future__ import annotations

import pytest

from meteoflow.functions import rules as R

SCHEMA = "city string, temperature double, humidity double, wind_speed double, visibility double, condition_main string"
# city, temperature, humidity, wind, visibility, condition; outdoor, leisure, beach, flag, colour
CASES = [
    ("Paris", 17.0, 59.99, 5.0, 8000.01, "Clear", 100, 60, None, "Cold", "green"),
    ("Paris", 24.0, 60.0, 5.01, 8000.0, "Clouds", 75, 70, None, "Comfortable", "orange"),
    ("Paris", 24.01, 75.01, 5.0, 10000.0, "Mist", 15, 70, None, "Humid", "orange"),
    ("Paris", 28.01, 90.0, 9.0, None, "Fog", 0, 0, None, "Hot", "green"),
    ("Paris", 20.0, 50.0, 1.0, 9000.0, "Snow", 0, 70, None, "Severe Weather", "red"),
    ("Paris", None, None, None, None, None, 0, 0, None, "Comfortable", "green"),
    ("Dubai", 27.0, 75.0, 4.49, 10000.0, "Clear", 40, 100, 100, "Comfortable", "green"),
    ("Dubai", 32.01, 50.0, 4.5, 10000.0, "Clear", 50, 60, 30, "Hot", "green"),
    ("Dubai", 30.0, 50.0, 2.0, 10000.0, "Rain", 0, 30, 20, "Severe Weather", "red"),
    ("Bali", 20.0, 50.0, 2.0, 10000.0, "Clear", 0, 100, 50, "Comfortable", "green"),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = spark.createDataFrame([(*c[:6], i) for i, c in enumerate(CASES)], f"{SCHEMA}, i int")
    columns = [R.outdoor_points(), R.leisure_points(), R.beach_points(), R.discomfort_flag(), R.severity_colour()]
    return {r[0]: tuple(r[1:]) for r in rows.select("i", *columns).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reading(judged, i):
    assert judged[i] == CASES[i][6:]
