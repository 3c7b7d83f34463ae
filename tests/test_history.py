"""Cleaning and historical reports on a small hand-worked CSV export."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meteoflow.operators import history as H
from meteoflow.sources.history_csv import read_history_csv

# A small export, made up for the test: a repeated line (10 and 10.0), a line
# missing its visibility, and a place seen once.
CSV = """city,country,temperature,feels_like,humidity,wind_speed,visibility,cloudiness,condition_main,condition_desc,timestamp_readable
Oslo,NO,10,10,60,2,8000,20,Clouds,few clouds,2024-01-01 09:00:00
Oslo,NO,10.0,10,60,2,8000,20,Clouds,few clouds,2024-01-01 09:00:00
Oslo,NO,12,12,70,4,8000,20,Rain,light rain,2024-01-01 09:30:00
Oslo,NO,14,14,80,6,8000,20,Snow,snow,2024-01-01 10:00:00
Oslo,NO,99,99,80,6,,20,Clear,clear sky,2024-01-01 11:00:00
Dubai,AE,30,30,40,2,10000,0,Clear,clear sky,2024-01-01 09:00:00
"""


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("history") / "export.csv"
    path.write_text(CSV)
    return H.clean_history(read_history_csv(spark, str(path))).cache()


def test_cleaning_removes_duplicates_and_incomplete_rows(clean):
    assert clean.count() == 4
    assert sorted(r.travel_score for r in clean.collect()) == [2, 2, 3, 4]


def test_profile_and_radar(clean):
    prof = {r.city: r for r in H.city_profile(clean).collect()}
    assert (prof["Oslo"].avg_temp, prof["Oslo"].avg_humidity, prof["Oslo"].avg_wind, prof["Oslo"].avg_visibility) == (12.0, 70.0, 4.0, 8000.0)
    radar = {r.city: r for r in H.radar_scores(H.city_profile(clean)).collect()}
    assert (radar["Oslo"].temp_score, radar["Oslo"].humidity_score, radar["Oslo"].wind_score, radar["Oslo"].visibility_score) == (0.0, 37.5, 0.0, 80.0)
    assert (radar["Dubai"].temp_score, radar["Dubai"].humidity_score, radar["Dubai"].wind_score, radar["Dubai"].visibility_score) == (100.0, 75.0, 50.0, 100.0)


def test_one_city_radar_has_no_temperature_score(clean):
    radar = H.radar_scores(H.city_profile(clean.where(F.col("city") == "Oslo"))).first()
    assert radar.temp_score is None


def test_hourly_matrix(clean):
    hourly = H.hourly_suitability(clean)
    m = {r.hour: r for r in H.suitability_matrix(hourly, ["Oslo", "Dubai"]).collect()}
    assert (m[9].Oslo, m[9].Dubai, m[10].Oslo, m[10].Dubai) == (1.0, 2.0, 1.0, None)


def test_volatility_risk_and_predictability(clean):
    risk = {r.city: r for r in H.risk_assessment(H.city_volatility(clean)).collect()}
    oslo, dubai = risk["Oslo"], risk["Dubai"]
    assert (oslo.temp_volatility, oslo.humidity_volatility, oslo.wind_volatility, oslo.data_points) == (2.0, 10.0, 2.0, 3)
    assert (dubai.temp_volatility, dubai.humidity_volatility, dubai.wind_volatility, dubai.data_points) == (None, None, None, 1)
    assert (oslo.predictability_score, oslo.band, oslo.wind_risk) == (65.0, "orange", "green")
    assert (dubai.predictability_score, dubai.band, dubai.wind_risk) == (None, "red", "green")


def test_marketing(clean):
    m = {r.city: r for r in H.marketing_opportunity(clean).collect()}
    assert (m["Oslo"].clear_weather_ratio, m["Oslo"].promotion_strategy.split(" Promotions")[0]) == (0.0, "Winter")
    assert (m["Dubai"].clear_weather_ratio, m["Dubai"].promotion_strategy.split(" Promotions")[0]) == (1.0, "Summer")
    assert m["Dubai"].strategy_label.startswith("Dubai: Summer Promotions")


def test_missing_tokens_and_country_na(spark):
    raw = spark.createDataFrame(
        [("Windhoek", "NA", "N/A", "1", "null", "NaN", "NA", "", "Clear", "", "NA")],
        "city string, country string, temperature string, feels_like string, humidity string, wind_speed string, "
        "visibility string, cloudiness string, condition_main string, condition_desc string, timestamp_readable string",
    )
    r = H.coerce_types(raw).first()
    assert r.country == "NA" and r.condition_desc is None and r.event_time is None
    assert (r.temperature, r.feels_like, r.humidity, r.wind_speed, r.visibility, r.cloudiness) == (None, 1.0, None, None, None, None)


def test_cleaning_twice_equals_once(clean):
    typed_again = clean.drop("hour", "travel_score")
    again = H.with_hour_and_travel_score(H.drop_incomplete(H.drop_duplicate_rows(typed_again)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))


def test_best_travel_hours_keep_ties(spark):
    hourly = spark.createDataFrame(
        [(9, "Oslo", 1.0), (10, "Oslo", 2.0), (11, "Oslo", 2.0), (9, "Dubai", 0.5)],
        "hour int, city string, avg_travel_score double",
    )
    got = sorted(map(tuple, H.best_travel_hours(hourly).collect()))
    assert got == [("Dubai", 9, 0.5), ("Oslo", 10, 2.0), ("Oslo", 11, 2.0)]
