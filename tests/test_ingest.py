"""Ingest: accepting responses, parsing malformed documents, publishing records."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from meteoflow.operators import ingest as I
from meteoflow.sources.messages import kafka_source_options

# A weather document as the API returns it (values made up for the test).
DOC = {
    "name": "Barcelona",
    "dt": 1704110400,
    "visibility": 10000,
    "coord": {"lat": 41.5, "lon": 2.25},
    "main": {"temp": 22.5, "feels_like": 22.0, "humidity": 55},
    "wind": {"speed": 3.5},
    "weather": [{"main": "Clear", "description": "clear sky"}],
    "sys": {"country": "ES"},
    "clouds": {"all": 5},
    "cod": 200,
    "base": "stations",
}


def _parse(spark, texts):
    df = spark.createDataFrame([(i, 0, t.encode("utf-8")) for i, t in enumerate(texts)], "offset long, partition int, value binary")
    return {r.offset: r for r in I.parse_messages(df).collect()}


def test_document_flattens_to_observation_row(spark):
    (r,) = _parse(spark, [json.dumps(DOC)]).values()
    assert (r.city, r.latitude, r.longitude, r.temperature, r.feels_like, r.humidity, r.wind_speed, r.visibility) == (
        "Barcelona", 41.5, 2.25, 22.5, 22.0, 55, 3.5, 10000,
    )
    assert (r.condition_main, r.condition_desc, r.country, r.cloudiness, r.timestamp) == (
        "Clear", "clear sky", "ES", 5, 1704110400,
    )
    assert r.timestamp_readable == "2024-01-01 12:00:00"


def test_malformed_documents_are_kept_with_nulls(spark):
    no_weather = dict(DOC, weather=[])
    two_weather = dict(DOC, weather=[{"main": "Rain", "description": "light rain"}, {"main": "Mist", "description": "mist"}])
    fractional = dict(DOC, main={"temp": 22.5, "feels_like": 22.0, "humidity": 55.5})
    quoted = dict(DOC, main={"temp": "22.5", "feels_like": 22.0, "humidity": 55})
    late = dict(DOC, dt=2_200_000_000)
    truncated = json.dumps(DOC)[:60]
    rows = _parse(spark, [json.dumps(no_weather), json.dumps(two_weather), json.dumps(fractional), json.dumps(quoted), json.dumps(late), truncated, "<html>oops</html>"])
    assert rows[0].condition_main is None and rows[0].city == "Barcelona"
    assert (rows[1].condition_main, rows[1].condition_desc) == ("Rain", "light rain")
    assert rows[2].humidity is None and rows[2].temperature == 22.5
    assert rows[3].temperature is None and rows[3].humidity == 55
    assert rows[4].timestamp == 2_200_000_000 and rows[4].timestamp_readable == "2039-09-18 23:06:40"
    for bad in (rows[5], rows[6]):
        assert all(bad[c] is None for c in I.OBSERVATION_OUTPUT if c not in ("partition", "offset"))


def test_only_usable_documents_are_accepted(spark):
    rows = [
        (1, 10, "X", 200, json.dumps(DOC)),
        (2, 10, "X", 404, json.dumps({"cod": "404", "message": "city not found"})),
        (3, 10, "X", 200, "{}"),
        (4, 10, "X", 200, ""),
        (5, 10, "X", 200, None),
        (6, 10, "X", 200, "<html></html>"),
        (7, 10, "X", 200, "[1, 2]"),
        (8, 10, "X", 200, json.dumps(DOC)[:50]),
    ]
    df = spark.createDataFrame(rows, "response_id long, place_id long, requested_city string, status int, body string")
    df = df.withColumn("requested_at", F.current_timestamp())
    assert [r.response_id for r in I.accept_responses(df).collect()] == [1]


def test_records_round_trip_through_the_parser(spark):
    named = dict(DOC, name="Malé")
    unnamed = {k: v for k, v in DOC.items() if k != "name"}
    numeric = dict(DOC, name=12)
    rows = [(i, 1, "X", 200, json.dumps(d, ensure_ascii=a)) for i, (d, a) in enumerate([(named, True), (named, False), (unnamed, True), (numeric, True)])]
    df = spark.createDataFrame(rows, "response_id long, place_id long, requested_city string, status int, body string")
    df = df.withColumn("requested_at", F.current_timestamp())
    recs = {r.response_id: r for r in I.to_records(I.accept_responses(df)).collect()}
    assert recs[0].key == "Malé".encode("utf-8") == recs[1].key
    assert recs[2].key is None and recs[3].key is None
    for r in recs.values():
        assert json.loads(bytes(r.value).decode("utf-8")) == json.loads(rows[r.response_id][4])


def test_kafka_source_starts_latest_and_tolerates_loss():
    opts = kafka_source_options("broker:9092", "weather")
    assert opts["subscribe"] == "weather" and opts["startingOffsets"] == "latest"
    assert opts["failOnDataLoss"] == "false"


def test_validation_report_counts(spark):
    # Topic records made up for the test, including a broken and a re-sent value.
    base = json.dumps(DOC)
    rows = [
        (0, 1, "2024-01-01 12:00:05", base),
        (0, 1, "2024-01-01 12:00:05", base),  # the same record twice: not a re-send
        (0, 2, "2024-01-01 12:10:00", base),  # re-sent later
        (1, 1, "2024-01-02 00:10:00", base),  # re-sent the next day
        (1, 2, "2024-01-02 00:11:00", json.dumps(dict(DOC, weather=[]))),
        (1, 3, "2024-01-02 00:12:00", json.dumps(dict(DOC, dt=1704500000))),
        (1, 4, "2024-01-02 00:13:00", "{broken"),
        (1, 5, "2024-01-02 00:14:00", json.dumps({k: v for k, v in DOC.items() if k != "name"})),
    ]
    df = spark.createDataFrame(rows, "partition int, offset long, ts string, v string").select(
        "partition", "offset", F.to_timestamp("ts").alias("timestamp"), F.encode("v", "UTF-8").alias("value")
    )
    got = {str(r.record_date): r for r in I.validation_report(df).collect()}
    d1, d2 = got["2024-01-01"], got["2024-01-02"]
    assert (d1.records, d1.resent, d1.invalid_json) == (3, 1, 0)
    assert (d2.records, d2.resent, d2.invalid_json, d2.no_condition, d2.future_time, d2.no_city) == (5, 1, 1, 1, 1, 1)
