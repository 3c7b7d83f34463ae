"""Time series of places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import series as S
from meteoflow.session import use_utc
from meteoflow.sources.tables import read_readings, read_responses


def reading_age_at_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """How old the newest reading of a place was at each poll."""
    use_utc(spark)
    return S.reading_age_at_poll(read_responses(spark, data_dir), read_readings(spark, data_dir))


def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even hourly series of each place, short gaps filled on a straight line."""
    use_utc(spark)
    return S.hourly_series(read_readings(spark, data_dir))


JOBS = ("reading_age_at_poll", "hourly_series_filled")
