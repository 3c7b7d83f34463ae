"""Exploration jobs over the whole observation history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import explore as X
from meteoflow.session import use_utc
from meteoflow.sources.observations import register_weather_view
from meteoflow.sources.tables import read_readings


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_readings(spark, data_dir)


def distinct_cities_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places in order of first appearance."""
    return X.distinct_cities_first_seen(_readings(spark, data_dir))


def city_comparison_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and humidity series of the default comparison places."""
    return X.city_comparison_series(_readings(spark, data_dir))


def city_recent_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place's 20 newest readings, oldest first."""
    return X.city_recent_log(_readings(spark, data_dir))


def mean_temperature_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per place with a 95% interval."""
    return X.mean_temperature(_readings(spark, data_dir))


def wind_humidity_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind against humidity for the default comparison places."""
    return X.wind_humidity_points(_readings(spark, data_dir))


def readings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight stored readings."""
    return X.preview(_readings(spark, data_dir))


def time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC time columns of each reading."""
    return X.time_columns(_readings(spark, data_dir))


def weather_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the observation table as the SQL view ``weather`` and return its rows."""
    register_weather_view(_readings(spark, data_dir), "weather")
    return spark.sql("SELECT * FROM weather")


JOBS = (
    "distinct_cities_first_seen",
    "city_comparison_series",
    "city_recent_log",
    "mean_temperature_by_city",
    "wind_humidity_points",
    "readings_preview",
    "time_columns",
    "weather_sql_view",
)
