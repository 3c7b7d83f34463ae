"""Window edges of the live views, worked by hand."""

from __future__ import annotations

from meteoflow.operators import live as L

from .readings_rows import frame, reading

DAY = "2024-01-01 "
ROWS = [
    reading(1, "Oslo", DAY + "11:29:59", 0.0, 50, 9.0, "Snow"),
    reading(2, "Oslo", DAY + "11:30:00", 18.0, 50, 6.0, "Clear"),
    reading(3, "Oslo", DAY + "11:45:00", 20.0, 50, 2.0, "Clouds"),
    reading(4, "Oslo", DAY + "11:59:59", 22.0, 50, 3.0, None),
    reading(5, "Oslo", DAY + "12:00:00", 30.0, 50, 1.0, "Rain"),
    reading(6, "Oslo", DAY + "12:03:20", 40.0, 50, 1.0, "Clear"),
]


def test_map_window_includes_both_ends(spark):
    rows = L.snapshot_window_rows(frame(spark, ROWS)).collect()
    assert sorted(r.seq for r in rows) == [3, 4, 5]
    assert {str(r.window_end) for r in rows} == {"2024-01-01 12:00:00"}


def test_scoring_window_excludes_its_end(spark):
    rows = L.trailing_window_rows(frame(spark, ROWS)).collect()
    assert sorted(r.seq for r in rows) == [2, 3, 4]


def test_map_takes_newest_whole_row(spark):
    rows = L.live_weather_map(frame(spark, ROWS)).collect()
    assert [(r.seq, r.colour) for r in rows] == [(5, "red")]


def test_summary_skips_missing_conditions(spark):
    (r,) = L.window_summary(frame(spark, ROWS)).collect()
    assert (r.temperature, r.wind_speed, r.condition_main, r.timestamp_readable) == (
        20.0,
        6.0,
        "Clouds",
        "2024-01-01 11:59:59",
    )


def test_newest_row_alone_gives_empty_windows(spark):
    only_newest = frame(spark, ROWS[-1:])
    assert L.snapshot_window_rows(only_newest).count() == 0
    assert L.window_summary(only_newest).count() == 0


def test_empty_input_keeps_schema(spark):
    empty = frame(spark, [])
    out = L.window_summary(empty)
    assert out.count() == 0 and out.columns[:2] == ["window_end", "city"]
    assert L.window_anchor(empty).count() == 0


def test_null_place_is_one_map_group_but_not_summarised(spark):
    rows = ROWS + [reading(7, None, DAY + "11:50:00"), reading(8, None, DAY + "11:55:00")]
    df = frame(spark, rows)
    assert sorted((r.city, r.seq) for r in L.live_weather_map(df).collect() if r.city is None) == [(None, 8)]
    assert all(r.city is not None for r in L.window_summary(df).collect())


def test_anchor_floors_to_both_grids(spark):
    (r,) = L.window_anchor(frame(spark, ROWS)).collect()
    assert (str(r.latest_event_time), str(r.anchor_5min), str(r.anchor_15min)) == (
        "2024-01-01 12:03:20",
        "2024-01-01 12:00:00",
        "2024-01-01 12:00:00",
    )


def test_window_bounds_reach_the_scan(spark, tmp_path):
    path = str(tmp_path / "readings")
    frame(spark, ROWS).write.parquet(path)
    plan = L.window_summary(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp," in plan and "LessThan(timestamp," in plan


def test_partitioned_table_finds_the_anchor_in_its_newest_date(spark, tmp_path):
    from meteoflow.sources.observations import write_observations

    path = str(tmp_path / "observations")
    rows = ROWS + [reading(9, "Rome", "2023-12-31 23:59:00"), reading(10, None, None)]
    write_observations(frame(spark, rows), path)
    table = spark.read.parquet(path)
    assert L.latest_epoch(table) == L.latest_epoch(frame(spark, rows))
    assert sorted(r.seq for r in L.snapshot_window_rows(table).collect()) == [3, 4, 5]
