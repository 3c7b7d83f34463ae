"""Historical report jobs over the cleaned weather history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import history as H
from meteoflow.operators.season import temperature_anomalies
from meteoflow.session import scratch_path, use_utc
from meteoflow.sources.history_csv import read_history_csv, write_history_csv
from meteoflow.sources.tables import read_history_table, read_readings


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_history_table(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.clean_history(_raw(spark, data_dir))


def clean_history_csv(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Read the historical CSV (header row, text fields), clean it and write the
    cleaned table that the historical reports read. Returns the written table.
    """
    use_utc(spark)
    H.clean_history(read_history_csv(spark, csv_path, multi_line=True)).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def clean_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the history table and write it as the input of the reports; returns the written table."""
    out = scratch_path(spark, "clean_history")
    _clean(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def coerce_history_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """History with numbers, times and missing values typed."""
    return H.coerce_types(_raw(spark, data_dir))


def drop_duplicate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed history without exact duplicates."""
    return H.drop_duplicate_rows(H.coerce_types(_raw(spark, data_dir)))


def drop_incomplete_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed history without rows missing any field."""
    return H.drop_incomplete(H.coerce_types(_raw(spark, data_dir)))


def travel_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive travel score of each cleaned observation."""
    return H.travel_scores(_clean(spark, data_dir))


def suitability_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suitability tier of each cleaned observation."""
    return H.suitability_tiers(_clean(spark, data_dir))


def hourly_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean suitability tier per hour and place."""
    return H.hourly_suitability(_clean(spark, data_dir))


def climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate and suitability at every level of place and time, with totals."""
    return H.climate_rollup(_clean(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discomfort flags of all observations under other heat, cold and humidity limits."""
    return H.alert_threshold_sweep(_clean(spark, data_dir))


def best_travel_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of day with each place's best mean suitability tier, all ties kept."""
    return H.best_travel_hours(H.hourly_suitability(_clean(spark, data_dir)))


def suitability_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-by-place matrix of mean suitability, one column per place in code-point order.

    The place list is the distinct places of the cleaned history, fetched
    first (one name per place) because the column set must be known to plan
    the pivot. The hourly means are written once and read for both. For very
    many places, ``hourly_suitability`` holds the same figures as rows.
    """
    path = scratch_path(spark, "hourly_suitability")
    H.hourly_suitability(_clean(spark, data_dir)).write.parquet(path)
    hourly = spark.read.parquet(path)
    cities = [r["city"] for r in hourly.select("city").distinct().orderBy("city").collect()]
    return H.suitability_matrix(hourly, cities)


def city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature, humidity, wind and visibility per place."""
    return H.city_profile(_clean(spark, data_dir))


def city_weather_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radar chart scores of each place relative to all places."""
    return H.radar_scores(H.city_profile(_clean(spark, data_dir)))


def temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ordered temperature and humidity with hour and weekday."""
    return H.temperature_trends(_clean(spark, data_dir))


def city_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means and volatilities per place."""
    return H.city_volatility(_clean(spark, data_dir))


def wind_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind risk colour per place."""
    return H.wind_risk(H.city_volatility(_clean(spark, data_dir)))


def risk_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature- and humidity-volatility quadrant per place."""
    return H.risk_quadrants(H.city_volatility(_clean(spark, data_dir)))


def predictability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictability score and band per place."""
    return H.predictability(H.city_volatility(_clean(spark, data_dir)))


def weather_risk_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk report: volatility, wind risk, quadrant and predictability per place."""
    return H.risk_assessment(H.city_volatility(_clean(spark, data_dir)))


def clear_weather_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear-sky share per place."""
    return H.clear_weather_ratio(_clean(spark, data_dir))


def marketing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature, humidity and observation count per place."""
    return H.marketing_summary(_clean(spark, data_dir))


def marketing_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate summary, clear-sky ratio and promotion strategy per place."""
    return H.marketing_opportunity(_clean(spark, data_dir))


def seasonal_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each place's live days are for the month, by its own history."""
    return temperature_anomalies(read_readings(spark, data_dir), _clean(spark, data_dir))


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the observation table as the historical CSV; returns the CSV read back as text."""
    use_utc(spark)
    out = scratch_path(spark, "history_csv")
    write_history_csv(H.history_export_rows(read_readings(spark, data_dir)), out)
    return read_history_csv(spark, out, multi_line=True)


JOBS = (
    "clean_weather_history",
    "coerce_history_types",
    "drop_duplicate_history",
    "drop_incomplete_history",
    "travel_score",
    "suitability_tier",
    "hourly_suitability",
    "best_travel_hours",
    "climate_rollup",
    "alert_threshold_sweep",
    "suitability_matrix",
    "city_profile",
    "city_weather_radar",
    "temperature_trends",
    "city_volatility",
    "wind_risk",
    "risk_quadrants",
    "predictability_scores",
    "weather_risk_assessment",
    "clear_weather_ratio",
    "marketing_summary",
    "marketing_opportunity",
    "seasonal_temperature_anomalies",
    "export_history_csv",
)
