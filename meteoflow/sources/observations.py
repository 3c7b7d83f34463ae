"""The observation table: Parquet, partitioned by UTC event date.

Partitioning by ``event_date`` lets a query on recent windows read one or two
date folders instead of the whole history (partition pruning), as long as it
filters on ``event_date`` as well as on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions.time import utc_date

PARTITION_COLUMN = "event_date"


def with_event_date(df: DataFrame, epoch_col: str = "timestamp") -> DataFrame:
    """Add the partition column, the UTC date of the reading (NULL time gives NULL)."""
    return df.withColumn(PARTITION_COLUMN, utc_date(F.col(epoch_col)))


def write_observations(df: DataFrame, path: str, mode: str = "overwrite", max_records_per_file: int = 5_000_000) -> None:
    """Write observations partitioned by event date.

    Rows are rebalanced by date first: adaptive execution splits a large day over
    several tasks and joins small ones, so tasks don't write a file for every date
    each. Files are capped at ``max_records_per_file``.
    """
    dated = df if PARTITION_COLUMN in df.columns else with_event_date(df)
    (
        dated.hint("rebalance", PARTITION_COLUMN)
        .sortWithinPartitions(PARTITION_COLUMN)
        .write.mode(mode)
        .option("maxRecordsPerFile", str(max_records_per_file))
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of what has been committed to the observation table."""
    return spark.read.parquet(path)


def register_weather_view(observations: DataFrame, name: str = "weather") -> DataFrame:
    """Expose observations to SQL users as a temporary view; returns the view's rows."""
    observations.createOrReplaceTempView(name)
    return observations.sparkSession.table(name)
