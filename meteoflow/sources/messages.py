"""The message topic as a stream source and as a sink.

A deployment reads the topic from Kafka (this needs the
``spark-sql-kafka-0-10`` package on the classpath). The same records can be
replayed from Parquet files in the broker's schema, which is how backfills
and tests run the pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.schema import MESSAGE_SCHEMA


def kafka_source_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Subscribe from the latest offsets and keep running when offsets were aged out."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }


def read_message_stream(
    spark: SparkSession,
    *,
    kafka_servers: str | None = None,
    topic: str | None = None,
    files: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of topic records (``key``, ``value``, ``partition``, ``offset``, ...).

    Give either ``kafka_servers`` and ``topic``, or ``files``: a folder of
    Parquet record files (optionally filtered by ``file_glob``).
    """
    if kafka_servers:
        if not topic:
            raise ValueError("a Kafka source needs a topic")
        return spark.readStream.format("kafka").options(**kafka_source_options(kafka_servers, topic)).load()
    if not files:
        raise ValueError("give kafka_servers and topic, or a files folder")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(files)


def write_records(
    records: DataFrame,
    *,
    kafka_servers: str | None = None,
    topic: str | None = None,
    path: str | None = None,
) -> None:
    """Write ``key``/``value`` records to a Kafka topic, or to a Parquet record table.

    ``records`` must carry binary ``key`` and ``value`` columns.
    """
    if kafka_servers:
        if not topic:
            raise ValueError("a Kafka sink needs a topic")
        (
            records.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", topic)
            .save()
        )
        return
    if not path:
        raise ValueError("give kafka_servers and topic, or a path")
    records.write.mode("overwrite").parquet(path)
