"""Ingest jobs: accepting API responses, publishing records, parsing the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import ingest as I
from meteoflow.session import scratch_path, use_utc
from meteoflow.sources.messages import write_records
from meteoflow.sources.observations import with_event_date, write_observations
from meteoflow.sources.tables import read_message_table, read_responses


def accept_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """API responses that carry a usable weather document."""
    use_utc(spark)
    return I.accept_responses(read_responses(spark, data_dir))


def publish_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted documents as topic records, written to a record table; returns the records."""
    use_utc(spark)
    records = I.to_records(I.accept_responses(read_responses(spark, data_dir)))
    out = scratch_path(spark, "weather_records")
    write_records(records, path=out)
    return spark.read.parquet(out).select("response_id", "key", "value")


def parse_weather_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-parse every topic record and overwrite the observation table (by event date); returns it."""
    use_utc(spark)
    parsed = with_event_date(I.parse_messages(read_message_table(spark, data_dir)))
    out = scratch_path(spark, "observations")
    write_observations(parsed, out)
    return spark.read.schema(parsed.schema).parquet(out).select(*I.OBSERVATION_OUTPUT)


def ingest_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data-quality counts of the message topic."""
    use_utc(spark)
    return I.validation_report(read_message_table(spark, data_dir))


JOBS = (
    "accept_responses",
    "publish_weather_responses",
    "parse_weather_messages",
    "ingest_validation_report",
)
