"""Batch jobs over the whole observation history: every sliding window, corrections and storms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import backfill as B
from meteoflow.operators import corrections as C
from meteoflow.operators.storms import storm_regions as storms
from meteoflow.session import scratch_path, use_utc
from meteoflow.sources.tables import read_readings


def _summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return B.sliding_window_summaries(read_readings(spark, data_dir))


def sliding_window_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 30-minute window, every 5 minutes, per place."""
    return _summaries(spark, data_dir)


def activity_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top places per activity for every window."""
    return B.activity_rank_history(_summaries(spark, data_dir))


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each place carried each discomfort flag."""
    return B.alert_history(_summaries(spark, data_dir))


def late_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write corrections of the summaries and alerts that late readings would have changed; returns the table."""
    use_utc(spark)
    path = scratch_path(spark, "window_corrections")
    C.append_corrections(C.late_window_corrections(read_readings(spark, data_dir)), path)
    return C.read_corrections(spark, path)


def storm_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storms: severe weather at neighbouring places, followed through space and time."""
    use_utc(spark)
    return storms(read_readings(spark, data_dir))


JOBS = ("sliding_window_history", "activity_rank_history", "alert_history", "late_window_corrections", "storm_regions")
