"""Announce a place's discomfort flag only when it changes, however long it lasts.

The flag that a place had last outlives every window. It is kept in a small table beside the
query's checkpoint, one row per place, written anew by each micro-batch that closes windows.
A batch reads the table of the batch before it and replaces its own outputs, so repeating a
batch after a failure gives the same changes and the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from meteoflow.sources.filesystem import names_in, remove_folder
from meteoflow.streaming.sinks import start_batches

FLAG_SCHEMA = "city string, window_end timestamp, flag string"
CHANGE_SCHEMA = "window_end timestamp, city string, previous_flag string, flag string, temperature double, humidity double, condition_main string"
CHANGE_COLUMNS = [part.split(" ")[0] for part in CHANGE_SCHEMA.split(", ")]


def with_known_flags(alerts: DataFrame, known: DataFrame) -> DataFrame:
    """The alerts of closed windows together with the flags known before, which are marked ``is_known``."""
    new = alerts.withColumn("is_known", F.lit(False))
    return new.unionByName(known.withColumn("is_known", F.lit(True)), allowMissingColumns=True)


def flag_changes(rows: DataFrame) -> DataFrame:
    """Alerts whose flag differs from the place's flag in its window before; the first of a place is one.

    A window per place holds one row for each of its closed windows, not its readings.
    """
    before = F.lag("flag").over(Window.partitionBy("city").orderBy("window_end"))
    told = rows.withColumn("previous_flag", before)
    return told.where(~F.col("is_known") & ~F.col("flag").eqNullSafe(F.col("previous_flag"))).select(*CHANGE_COLUMNS)


def last_flags(rows: DataFrame) -> DataFrame:
    """The flag that each place has now."""
    newest = F.max(F.struct("window_end", "flag"))
    return rows.groupBy("city").agg(newest.alias("r")).select("city", "r.window_end", "r.flag")


def write_changes(alerts: DataFrame, batch_id: int, path: str, flags_path: str) -> str | None:
    """Write the changes of one micro-batch and the flags after it, replacing any earlier attempt.

    Returns the folder of the flags, or None for a batch that closed no window.
    """
    spark = alerts.sparkSession
    earlier = [n for n in names_in(spark, flags_path) if int(n.split("=")[1]) < batch_id]
    known = spark.read.schema(FLAG_SCHEMA).parquet(f"{flags_path}/{earlier[-1]}") if earlier else spark.createDataFrame([], FLAG_SCHEMA)
    alerts = alerts.persist()
    try:
        if alerts.isEmpty():
            return None
        rows = with_known_flags(alerts, known)
        flag_changes(rows).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        folder = f"{flags_path}/batch={batch_id:012d}"
        last_flags(rows).write.mode("overwrite").parquet(folder)
        return folder
    finally:
        alerts.unpersist()


def changes_to_table(
    alerts: DataFrame, path: str, checkpoint: str, *, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Write each change of a stream of alerts once, under ``batch_id=<n>`` of ``path``.

    Restarting with the same checkpoint goes on with the flags that places had. Of the tables of
    flags, this run removes those of its own that no later batch can need.
    """
    own: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = write_changes(batch, batch_id, path, f"{checkpoint}/last_flags")
        if folder and folder not in own:
            own.append(folder)
            # A repeated batch reads the flags before its own.
            if len(own) > 2:
                remove_folder(batch.sparkSession, own.pop(0))

    return start_batches(alerts, write_batch, checkpoint, available_now, processing_time)
