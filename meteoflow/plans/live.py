"""Live dashboard jobs over the observation table: map, recommendations and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import live as L
from meteoflow.session import use_utc
from meteoflow.sources.tables import read_readings


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_readings(spark, data_dir, with_date=True)


def window_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest reading time and its 5- and 15-minute floors."""
    return L.window_anchor(_readings(spark, data_dir))


def snapshot_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings of the latest 15-minute map window, both ends included."""
    return L.snapshot_window_rows(_readings(spark, data_dir)).drop("event_date")


def trailing_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings of the trailing 30-minute scoring window, end excluded."""
    return L.trailing_window_rows(_readings(spark, data_dir)).drop("event_date")


def window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-place summary of the latest scoring window."""
    return L.window_summary(_readings(spark, data_dir))


def live_weather_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest reading per place in the latest map window, with marker colour."""
    return L.live_weather_map(_readings(spark, data_dir))


def observation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marker label text of each live map row."""
    return L.observation_labels(L.live_weather_map(_readings(spark, data_dir)))


def activity_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beach and outdoor-exclusion marks of each summarised place."""
    return L.with_eligibility(L.window_summary(_readings(spark, data_dir))).select(
        "window_end", "city", "is_beach", "outdoor_excluded"
    )


def activity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outdoor, leisure and beach points of each summarised place."""
    return L.with_activity_points(L.window_summary(_readings(spark, data_dir))).select(
        "window_end",
        "city",
        "temperature",
        "humidity",
        "wind_speed",
        "visibility",
        "condition_main",
        "outdoor_points",
        "leisure_points",
        "beach_points",
    )


def activity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best places right now for each activity, all ties kept."""
    scored = L.with_activity_points(L.window_summary(_readings(spark, data_dir)))
    return L.top_cities(scored)


def discomfort_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discomfort flag of each summarised place."""
    return L.discomfort_alerts(L.window_summary(_readings(spark, data_dir)))


def severe_weather_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose latest window ends in rain, thunderstorm or snow."""
    return L.severe_alerts(discomfort_alerts(spark, data_dir))


def comfortable_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each place in severe weather, the nearest comfortable place."""
    return L.comfortable_alternatives(L.window_summary(_readings(spark, data_dir)))


def discomfort_city_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places carrying each of Hot, Cold and Humid."""
    return L.discomfort_city_lists(discomfort_alerts(spark, data_dir))


def discomfort_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert board: Hot, Cold and Humid columns side by side."""
    return L.discomfort_board(discomfort_alerts(spark, data_dir))


def humidity_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place, temperature beside relative humidity intensity."""
    return L.humidity_intensity(L.window_summary(_readings(spark, data_dir)))


JOBS = (
    "window_anchor",
    "snapshot_window_rows",
    "trailing_window_rows",
    "window_summary",
    "live_weather_map",
    "observation_labels",
    "activity_eligibility",
    "activity_scores",
    "activity_recommendations",
    "discomfort_alerts",
    "severe_weather_alerts",
    "comfortable_alternatives",
    "discomfort_city_lists",
    "discomfort_board",
    "humidity_intensity",
)
