"""Data-quality and coverage jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import quality as Q
from meteoflow.operators.names import place_name_map as place_names
from meteoflow.session import scratch_path, use_checkpoint_dir, use_utc
from meteoflow.sources.tables import read_history_table, read_places, read_readings, read_responses


def response_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the API answered each place usefully, and when it last did."""
    use_utc(spark)
    return Q.response_status_summary(read_responses(spark, data_dir))


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether readings arrive under each polled place name."""
    use_utc(spark)
    return Q.poll_coverage(read_places(spark, data_dir), read_readings(spark, data_dir))


def duplicate_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings landed more than once for one place and time."""
    use_utc(spark)
    return Q.duplicate_readings_report(read_readings(spark, data_dir))


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrived behind the 10-minute streaming watermark."""
    use_utc(spark)
    return Q.late_reading_audit(read_readings(spark, data_dir))


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place and UTC day: counts, temperatures, humidity, wind and top condition."""
    use_utc(spark)
    return Q.daily_city_summary(read_readings(spark, data_dir))


def place_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the polled place that each city name means as a table to join, and return it."""
    use_utc(spark)
    use_checkpoint_dir(spark)
    path = scratch_path(spark, "place_name_map")
    found = place_names(read_places(spark, data_dir), read_readings(spark, data_dir), read_history_table(spark, data_dir))
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


JOBS = (
    "place_name_map",
    "response_status_summary",
    "poll_coverage",
    "duplicate_readings_report",
    "late_reading_audit",
    "daily_city_summary",
)
