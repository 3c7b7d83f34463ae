"""Single odd records and figures, with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meteoflow.functions.numeric import text_to_double
from meteoflow.functions.payload import is_json
from meteoflow.functions.text import number_text
from meteoflow.operators import forecast, history, ingest, live
from meteoflow.session import scratch_path
from meteoflow.sources import history_csv
from meteoflow.sources.tables import read_readings

from .readings_rows import frame, reading

T0 = 1_700_000_000 // 86400 * 86400


def test_json_is_judged_whole(spark):
    texts = {
        '{"a":1}': True,
        '{"a":1,"a":2}': True,
        "3": True,
        '{"a":1} junk': False,
        '{"a":1}] junk': False,
        '{"a":1}, 2': False,
        '{"a":': False,
        "<html>": False,
        "{'a':1}": False,
        '{"a":NaN}': False,
        '{"a":01}': False,
        '1,"w":2': False,
        '1} {"v":2': False,
        "1],[2": False,
        "": False,
        None: False,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json(F.col("t"))).collect()
    assert {r[0]: r[1] for r in rows} == texts


def test_odd_messages_are_kept_as_rows(spark):
    values = [
        '{"name":"A","name":"A","dt":1700000000,"main":{"temp":"NaN","humidity":50}}',
        '{"name":"B","dt":1700000000000000}',
        '{"name":"C","dt":1} junk',
    ]
    rows = [(v.encode(), 0, i) for i, v in enumerate(values)]
    got = ingest.parse_messages(spark.createDataFrame(rows, "value binary, partition int, offset long")).orderBy("offset").collect()
    assert [(r.city, r.temperature, r.humidity) for r in got] == [("A", None, 50), ("B", None, None), (None, None, None)]
    assert [r.event_time is None for r in got] == [False, True, True]
    assert got[1].timestamp == 1700000000000000 and got[1].timestamp_readable is None


def test_only_text_is_read_as_text(spark):
    values = [
        "{'name':'A','dt':1}",
        '{"name":{"x":1},"dt":2}',
        '{"name":12,"dt":3,"sys":{"country":["ES"]},"weather":[{"main":true,"description":"mist"}]}',
        '{"name":"12","dt":4,"sys":{"country":"NA"},"weather":[{"main":"Mist","description":null}]}',
        '{"name":"null","dt":5,"weather":{"main":"Mist"}}',
    ]
    rows = [(v.encode(), 0, i) for i, v in enumerate(values)]
    got = ingest.parse_messages(spark.createDataFrame(rows, "value binary, partition int, offset long")).orderBy("offset").collect()
    assert [(r.city, r.country, r.condition_main, r.condition_desc, r.timestamp) for r in got] == [
        (None, None, None, None, None),
        (None, None, None, None, 2),
        (None, None, None, "mist", 3),
        ("12", "NA", "Mist", None, 4),
        ("null", None, None, None, 5),
    ]
    bodies = [(i, 1, "X", None, 200, v) for i, v in enumerate(values)]
    responses = spark.createDataFrame(bodies, "response_id long, place_id long, requested_city string, requested_at timestamp, status int, body string")
    assert sorted(r.response_id for r in ingest.accept_responses(responses).collect()) == [1, 2, 3, 4]


def test_record_key_survives_repeated_fields(spark):
    bodies = ['{"name":"Oslo","id":1,"id":2}', '{"name":12}', '{"id":3}']
    rows = spark.createDataFrame(list(enumerate(bodies)), "response_id long, body string")
    assert [r.key for r in ingest.to_records(rows).orderBy("response_id").collect()] == [b"Oslo", None, None]


def test_means_beyond_six_decimals(spark):
    rows = spark.createDataFrame([("A", 0.1499996, 1.0, 1.0, 1.0)], "city string, temperature double, humidity double, wind_speed double, visibility double")
    assert history.city_profile(rows).first().avg_temp == 0.1


def test_matrix_with_names_that_differ_in_case(spark):
    hourly = spark.createDataFrame([(1, "Bali", 1.0), (1, "bali", 2.0), (2, "hour", 3.0)], "hour int, city string, avg_travel_score double")
    path = scratch_path(spark, "matrix_test")
    history.suitability_matrix(hourly, ["Bali", "bali", "hour"]).write.parquet(path)
    back = spark.read.parquet(path)
    assert back.columns == ["hour", "Bali", "bali (2)", "hour (2)"]
    assert sorted(map(tuple, back.collect())) == [(1, 1.0, 2.0, None), (2, None, None, 3.0)]


def test_only_decimal_text_is_a_number(spark):
    def typed(text: str):
        return spark.createDataFrame([(text,)], "t string").select(text_to_double(F.col("t"), ["NA"])).first()[0]

    assert [typed(t) for t in ("21.40", "-.5", "2e3", "NA", None)] == [21.4, -0.5, 2000.0, None, None]
    for text in ("nan", "Infinity", "1.5d", "12 km"):
        with pytest.raises(Exception, match="not a number"):
            typed(text)


def test_numbers_print_without_exponent(spark):
    numbers = {0.0005: "0.0005", 12345678.5: "12345678.5", -2.5e-7: "-0.00000025", 22.0: "22.0", 1e7: "10000000.0", 1.25e-5: "0.0000125"}
    rows = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", number_text(F.col("x"))).collect()
    assert {r[0]: r[1] for r in rows} == numbers


def test_csv_round_trip(spark):
    names = ["line\nbreak", 'quote " and, comma', " spaces ", "plain", "1E3", "0.50"]
    rows = history.history_export_rows(frame(spark, [reading(i, n, T0, temperature=0.0005) for i, n in enumerate(names)]))
    path = scratch_path(spark, "csv_test")
    history_csv.write_history_csv(rows, path)
    back = history_csv.read_history_csv(spark, path, multi_line=True)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    assert sorted(r.city for r in back.collect()) == sorted(names)


def test_live_views_read_only_the_newest_dates(spark):
    folder = scratch_path(spark, "dated_test")
    rows = frame(spark, [reading(d, "A", T0 + 86400 * d + 7200) for d in range(5)])
    rows.withColumn("event_date", F.to_date(F.timestamp_seconds("timestamp"))).write.partitionBy("event_date").parquet(f"{folder}/readings.parquet")
    summary = live.window_summary(read_readings(spark, folder, with_date=True), as_of=T0 + 86400 * 4 + 7500)
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and summary.columns == list(live.SUMMARY_COLUMNS)
    assert live.latest_epoch(read_readings(spark, folder, with_date=True)) == T0 + 86400 * 4 + 7200


def test_forecasts_start_at_the_newest_reading(spark):
    rows = [reading(i, "busy", T0 + 3600 * i, temperature=10.0) for i in range(12)]
    rows += [reading(100 + i, "quiet", T0 + 3600 * i, temperature=20.0) for i in range(3)]
    hours = {(r.city, r.forecast_hour.timestamp()) for r in forecast.temperature_forecast(frame(spark, rows), horizon_hours=2).collect()}
    assert len(hours) == 4 and {h for _, h in hours} == {T0 + 3600.0 * 12, T0 + 3600.0 * 13}

    windows = [("busy", T0 + 1800 * i, "Rain" if i % 2 else "Clear") for i in range(10)] + [("quiet", T0, "Rain")]
    summaries = spark.createDataFrame(windows, "city string, t long, condition_main string").withColumn("window_end", F.timestamp_seconds("t"))
    out = forecast.severe_weather_forecast(summaries).collect()
    assert {r.window_end.timestamp() for r in out} == {T0 + 1800.0 * 9}
    assert all(0 <= r.p_severe_next_window <= 1 and 0 <= r.p_severe_window_after <= 1 for r in out)
