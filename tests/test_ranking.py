"""Top places, alert board and recent-log ordering on small worked inputs."""

from __future__ import annotations

import datetime as dt

from meteoflow.operators import explore as X
from meteoflow.operators import live as L

from .readings_rows import frame, reading

SCORED_SCHEMA = (
    "window_end timestamp, city string, temperature double, humidity double, wind_speed double, "
    "outdoor_points int, leisure_points int, beach_points int"
)
END = dt.datetime(2024, 1, 1, 12, 0)


def _top(spark, rows):
    return L.top_cities(spark.createDataFrame(rows, SCORED_SCHEMA))


def test_all_ties_at_the_best_score_are_kept(spark):
    rows = [
        (END, "Bali", 28.0, 60.0, 2.0, 0, 10, 70),
        (END, "Dubai", 30.0, 50.0, 2.0, 0, 10, 70),
        (END, "Sydney", 20.0, 50.0, 2.0, 0, 10, 20),
        (END, "Paris", 20.0, 50.0, 2.0, 0, 10, None),
    ]
    beach = sorted((r.city, r.score) for r in _top(spark, rows).collect() if r.activity == "beach")
    assert beach == [("Bali", "70%"), ("Dubai", "70%")]


def test_zero_best_keeps_everyone_and_null_keeps_none(spark):
    rows = [(END, c, 1.0, 1.0, 1.0, 0, 0, None) for c in ("A", "B", "C")]
    out = _top(spark, rows).collect()
    assert sorted(r.city for r in out if r.activity == "outdoor") == ["A", "B", "C"]
    assert not [r for r in out if r.activity == "beach"]


def test_places_are_ranked_without_moving_them(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as with a table too large to be sent to every task
    try:
        plan = _top(spark, [(END, "Bali", 28.0, 60.0, 2.0, 0, 10, 70)])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, usual)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_board_pads_shorter_lists(spark):
    alerts = spark.createDataFrame(
        [(END, "Dubai", "Hot"), (END, "Cairo", "Hot"), (END, "Oslo", "Cold"), (END, "Rome", "Comfortable")],
        "window_end timestamp, city string, flag string",
    )
    board = [tuple(r) for r in L.discomfort_board(alerts).orderBy("position").collect()]
    assert board == [(1, "Cairo", "Oslo", ""), (2, "Dubai", "", "")]
    lists = {r.flag: r.cities for r in L.discomfort_city_lists(alerts).collect()}
    assert lists == {"Hot": ["Cairo", "Dubai"], "Cold": ["Oslo"]}


def test_empty_board_has_no_rows(spark):
    alerts = spark.createDataFrame([(END, "Rome", "Comfortable")], "window_end timestamp, city string, flag string")
    assert L.discomfort_board(alerts).count() == 0


def test_recent_log_keeps_newest_twenty_oldest_first(spark):
    rows = [reading(i, "Oslo", 1_700_000_000 + 60 * i) for i in range(1, 26)]
    log = X.city_recent_log(frame(spark, rows)).orderBy("position").collect()
    assert [r.seq for r in log] == list(range(6, 26))
    assert [r.position for r in log] == list(range(1, 21))


def test_humidity_intensity_all_saturated(spark):
    summary = spark.createDataFrame(
        [(END, "A", 20.0, 100.0), (END, "B", 21.0, 100.0), (END, "C", 22.0, None)],
        "window_end timestamp, city string, temperature double, humidity double",
    )
    got = {r.city: r.intensity for r in L.humidity_intensity(summary).collect()}
    assert got == {"A": 0.0, "B": 0.0, "C": None}
