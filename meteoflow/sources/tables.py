"""Batch readers of the landed tables in a data folder.

Each table is one Parquet dataset named ``<table>.parquet`` inside the folder.
Scans are lazy: Catalyst prunes columns and pushes filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.schema import READINGS_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str, with_date: bool = False) -> DataFrame:
    """The observation table: one row per landed message.

    ``with_date`` keeps the ``event_date`` column of a table that is partitioned
    by it, so that a query on recent windows reads only the folders it needs.
    """
    table = read_table(spark, data_dir, "readings")
    dated = with_date and "event_date" in table.columns
    return table.select(*READINGS_COLUMNS, *(["event_date"] if dated else []))


def read_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical export, every field as text."""
    return read_table(spark, data_dir, "weather_history")


def read_message_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the message topic in the broker's own schema."""
    return read_table(spark, data_dir, "weather_messages")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per HTTP request made by the poller."""
    return read_table(spark, data_dir, "api_responses")


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The polled place list."""
    return read_table(spark, data_dir, "places")
