"""An upserted observation store: one row per (place, reading time), latest landing wins.

The store is Parquet partitioned by UTC ``event_date``. A merge reads only the
date partitions the incoming batch touches (their dates, one value per day, are
fetched first and reach the scan as literals), keeps the row with the greatest
``seq`` per key, stages the result under a fresh folder and swaps those
partitions in with a dynamic partition overwrite. A swap that is cut short may
leave dates without rows, so a journal beside the store names each staged
result until it is in place, and the next merge first repeats what is open. Keeping the greatest ``seq`` is associative and
idempotent, so the result does not depend on how rows are batched, and
re-running a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.functions.time import utc_date
from meteoflow.schema import READINGS_COLUMNS, READINGS_SCHEMA
from meteoflow.sources.filesystem import names_in, path_exists, write_text

KEY = ("city", "timestamp")
# Stored columns; ``event_date`` is the partition folder. An explicit schema
# lets an empty store (no data files yet) be read.
STORE_SCHEMA = T.StructType(READINGS_SCHEMA.fields + [T.StructField("event_date", T.DateType())])


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The row with the greatest ``seq`` for each (city, timestamp); partial aggregation map-side."""
    others = [c for c in READINGS_COLUMNS if c not in KEY]
    newest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col("seq"))
    return (
        rows.groupBy(*KEY, "event_date")
        .agg(newest.alias("r"))
        .select(*[F.col(c) if c in KEY else F.col("r")[c].alias(c) for c in READINGS_COLUMNS], "event_date")
    )


def _swap_in(spark: SparkSession, staging_path: str, store_path: str) -> None:
    """Replace the store's date partitions by the staged ones; repeating it changes nothing."""
    (
        spark.read.schema(STORE_SCHEMA)
        .parquet(staging_path)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(store_path)
    )


def finish_open_merges(spark: SparkSession, store_path: str) -> int:
    """Repeat the swaps that the journal names as staged but not as done; returns the next entry's number."""
    journal = f"{store_path}_journal"
    names = names_in(spark, journal)
    for name in names:
        if name.endswith(".staged") and name.replace(".staged", ".done") not in names:
            staged = spark.read.text(f"{journal}/{name}", wholetext=True).first()[0]
            _swap_in(spark, staged, store_path)
            write_text(spark, f"{journal}/{name.replace('.staged', '.done')}", staged)
    return sum(name.endswith(".staged") for name in names)


def merge_into_store(spark: SparkSession, batch: DataFrame, store_path: str, staging_path: str) -> None:
    """Upsert ``batch`` (observation rows) into the store at ``store_path``.

    Rows without a place or a reading time are not merged. ``staging_path``
    must be a fresh folder on shared storage, and stay until the merge is done.
    One merge at a time may write to a store.
    """
    number = finish_open_merges(spark, store_path)
    incoming = (
        batch.where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
        .select(*READINGS_COLUMNS)
        .withColumn("event_date", utc_date(F.col("timestamp")))
    )
    if path_exists(spark, store_path):
        current = spark.read.schema(STORE_SCHEMA).parquet(store_path).select(*READINGS_COLUMNS, "event_date")
        touched = [r["event_date"] for r in incoming.select("event_date").distinct().collect()]
        candidates = current.where(F.col("event_date").isin(touched)).unionByName(incoming)
    else:
        candidates = incoming
    (
        latest_per_key(candidates)
        .hint("rebalance", "event_date")
        .sortWithinPartitions("event_date")
        .write.mode("overwrite")
        .partitionBy("event_date")
        .parquet(staging_path)
    )
    write_text(spark, f"{store_path}_journal/{number:09d}.staged", staging_path)
    finish_open_merges(spark, store_path)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(store_path).select(*READINGS_COLUMNS)
