"""Approximate jobs for very long histories and very many places."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators import approx as A
from meteoflow.operators import history as H
from meteoflow.operators import sketches as K
from meteoflow.session import scratch_path, use_utc
from meteoflow.sources.tables import read_history_table, read_readings


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate temperature percentiles per place."""
    use_utc(spark)
    return A.temperature_quantiles(read_readings(spark, data_dir))


def approx_risk_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk quadrants at approximate medians."""
    use_utc(spark)
    clean = H.clean_history(read_history_table(spark, data_dir))
    return A.approx_risk_quadrants(H.city_volatility(clean))


def approx_daily_distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact readings and approximate distinct places per UTC day."""
    use_utc(spark)
    return A.daily_distinct_cities(read_readings(spark, data_dir))


def heavy_hitter_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places that dominate the observation volume."""
    use_utc(spark)
    return A.heavy_hitter_cities(read_readings(spark, data_dir))


def temperature_sketch_store(spark: SparkSession, data_dir: str, periods: tuple[int, ...] = (7, 30, 90, 365)) -> DataFrame:
    """Temperature percentiles per place over the last week, month, quarter and year, from stored daily sketches.

    The history is read once, to fill the store; all periods end on its newest day.
    """
    use_utc(spark)
    path = scratch_path(spark, "temperature_sketches")
    K.store_sketches(H.clean_history(read_history_table(spark, data_dir)), path)
    stored = K.read_sketches(spark, path)
    newest = stored.agg(F.max("day")).first()[0] or date(1970, 1, 1)  # without history, any day gives no rows
    return K.range_quantiles(stored, [(newest - timedelta(days=n - 1), newest) for n in periods])


JOBS = (
    "approx_temperature_quantiles",
    "approx_risk_quadrants",
    "approx_daily_distinct_cities",
    "heavy_hitter_cities",
    "temperature_sketch_store",
)
