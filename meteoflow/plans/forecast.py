"""Forecasting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import backfill as B
from meteoflow.operators import forecast as FC
from meteoflow.operators import history as H
from meteoflow.operators import live as L
from meteoflow.session import use_utc
from meteoflow.sources.tables import read_history_table, read_readings


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next six hourly temperatures of each place, from its readings and the history's daily cycle."""
    use_utc(spark)
    clean = H.clean_history(read_history_table(spark, data_dir))
    return FC.temperature_forecast(read_readings(spark, data_dir), clean)


def severe_weather_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of severe weather in each place's next two 30-minute windows."""
    use_utc(spark)
    return FC.severe_weather_forecast(B.sliding_window_summaries(read_readings(spark, data_dir)))


def temperature_forecast_accuracy(spark: SparkSession, data_dir: str, holdout_hours: int = 6) -> DataFrame:
    """Backtest of the temperature forecast per horizon, against observed hourly means and persistence.

    Forecasts are issued ``holdout_hours`` before the newest reading.
    """
    use_utc(spark)
    readings = read_readings(spark, data_dir)
    latest = L.latest_epoch(readings)
    if latest is None:
        return spark.createDataFrame(
            [], "horizon_hours int, forecasts bigint, mae double, persistence_mae double, skill double"
        )
    cutoff = (latest // 3600) * 3600 - holdout_hours * 3600
    clean = H.clean_history(read_history_table(spark, data_dir))
    return FC.forecast_backtest(readings, clean, cutoff, horizon_hours=holdout_hours)


JOBS = ("temperature_forecast", "severe_weather_forecast", "temperature_forecast_accuracy")
