"""Live temperatures against what a place's own history has for the month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.time import utc_date


def temperature_anomalies(readings: DataFrame, clean_history: DataFrame) -> DataFrame:
    """How far each place's daily mean temperature is from its normal for that calendar month.

    The normal is the mean of the cleaned history of the same place and month, of
    any year; ``relative_anomaly`` is in standard deviations of it. Places
    without such history stay, with NULLs. Both sides are aggregated per place
    before they are joined, so a busy place isn't joined row by row.
    """
    days = (
        readings.where(F.col("city").isNotNull() & F.col("temperature").isNotNull())
        .withColumn("day", utc_date(F.col("timestamp")))
        .where(F.col("day").isNotNull())
        .groupBy("city", "day")
        .agg(F.avg("temperature").alias("day_temp"))
        .withColumn("month", F.month("day"))
    )
    normals = clean_history.groupBy("city", F.month("event_time").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("temperature").alias("normal_temp"),
        F.stddev_samp("temperature").alias("normal_spread"),
    )
    anomaly = F.col("day_temp") - F.col("normal_temp")
    return days.join(normals, ["city", "month"], "left").select(
        "city",
        "day",
        "day_temp",
        F.coalesce("rows", F.lit(0)).alias("normal_rows"),
        "normal_temp",
        "normal_spread",
        anomaly.alias("anomaly"),
        F.when(F.col("normal_spread") > 0, anomaly / F.col("normal_spread")).alias("relative_anomaly"),
    )
