"""Corrections of live summaries and alerts that late readings would have changed.

A stream publishes a window once, when it closes; readings that arrive later are stored but change
nothing that was published. Here each reading first learns which of its windows had closed by then.
As in the backfill, readings are summed up in 5-minute panes before they are copied into windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.config import AlertRules, WindowSpec
from meteoflow.functions.rules import discomfort_flag
from meteoflow.functions.time import in_calendar
from meteoflow.operators.backfill import in_windows, tasks_for
from meteoflow.operators.positions import with_prior_max
from meteoflow.sources.filesystem import path_exists

CORRECTION_SCHEMA = (
    "window_end timestamp, city string, late_rows long, published_flag string, published_temperature double, flag string, "
    "temperature double, humidity double, wind_speed double, condition_main string, flag_changed boolean"
)
KEY = ["window_end", "city"]


def _summary(counts: Column, prefix: str) -> list[Column]:
    """The window summary over the panes for which ``counts`` is true."""

    def total(c: str) -> Column:
        return F.sum(F.when(counts, F.col(c)))

    return [
        F.coalesce(total("rows"), F.lit(0)).alias(f"{prefix}rows"),
        F.try_divide(total("temperature_sum"), total("temperature_count")).alias(f"{prefix}temperature"),
        F.try_divide(total("humidity_sum"), total("humidity_count")).alias(f"{prefix}humidity"),
        F.max(F.when(counts, F.col("wind_speed"))).alias(f"{prefix}wind_speed"),
        F.max(F.when(counts, F.col("condition")))["condition_main"].alias(f"{prefix}condition_main"),
    ]


def late_window_corrections(
    readings: DataFrame, spec: WindowSpec = WindowSpec(), rules: AlertRules = AlertRules(), block_rows: int = 1 << 16
) -> DataFrame:
    """One row per closed window and place that got late readings: what was published, and what is right.

    A reading is late for a window that had closed before it arrived (in the order of ``seq``, which must be unique). Readings
    without a place belong to no window, but move time on. If all readings of a window were late, nothing was published.
    """
    if spec.summary_minutes % spec.summary_step_minutes:
        raise ValueError("window size must be a multiple of the step")
    step, copies = spec.summary_step_minutes * 60, spec.summary_minutes // spec.summary_step_minutes
    timed = readings.where(in_calendar(F.col("timestamp")).isNotNull())
    timed = timed.select("seq", "city", "timestamp", "temperature", "humidity", "wind_speed", "condition_main")
    placed = with_prior_max(timed, "timestamp", "seq", "newest", block_rows).where(F.col("city").isNotNull())

    # Pane p lies in the windows that end with the panes p to p + copies - 1; the first of them close first.
    pane = F.floor(F.col("timestamp") / step)
    closed = F.floor((F.col("newest") - spec.watermark_minutes * 60) / step) - pane
    late = F.when(closed > 0, F.least(closed, F.lit(copies))).otherwise(0)
    tasks = tasks_for(readings)
    dealt = placed.select("*", pane.alias("pane"), late.alias("late")).repartition(tasks, "city", "pane")
    panes = dealt.groupBy("city", "pane", "late").agg(
        F.count(F.lit(1)).alias("rows"),
        *[f(c).alias(f"{c}_{n}") for c in ("temperature", "humidity") for n, f in (("sum", F.sum), ("count", F.count))],
        F.max("wind_speed").alias("wind_speed"),
        F.max(F.when(F.col("condition_main").isNotNull(), F.struct("timestamp", "seq", "condition_main"))).alias("condition"),
    )
    windows = (
        in_windows(panes, "pane", copies, tasks)
        .groupBy("city", "stretch", "end")
        .agg(*_summary(F.lit(True), ""), *_summary(F.col("end") - F.col("pane") > F.col("late"), "published_"))
        .where(F.col("rows") > F.col("published_rows"))
    )
    published = discomfort_flag("published_temperature", "published_humidity", "published_condition_main", rules)
    flagged = windows.withColumn("flag", discomfort_flag(rules=rules)).withColumn(
        "published_flag", F.when(F.col("published_rows") > 0, published)
    )
    return flagged.select(
        F.timestamp_seconds(F.col("end") * step).alias("window_end"),
        "city",
        (F.col("rows") - F.col("published_rows")).alias("late_rows"),
        "published_flag",
        "published_temperature",
        "flag",
        "temperature",
        "humidity",
        "wind_speed",
        "condition_main",
        (~F.col("flag").eqNullSafe(F.col("published_flag"))).alias("flag_changed"),
    )


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """The newest correction of each window and place."""
    written = spark.read.schema(CORRECTION_SCHEMA).parquet(path)
    others = [c for c in written.columns if c not in KEY]
    newest = written.groupBy(*KEY).agg(F.max_by(F.struct(*others), "late_rows").alias("newest"))
    return newest.select(*KEY, "newest.*")


def append_corrections(corrections: DataFrame, path: str) -> None:
    """Add corrections to the table at ``path``, but for those that it has.

    A window is corrected again only when it got more late readings since, so a rerun adds nothing.
    One job at a time may write to a table.
    """
    spark = corrections.sparkSession
    if path_exists(spark, path):
        told = spark.read.schema(CORRECTION_SCHEMA).parquet(path).select(*KEY, "late_rows")
        corrections = corrections.join(told, [*KEY, "late_rows"], "left_anti")
    corrections.write.mode("append").parquet(path)
