"""Stored temperature sketches: percentiles of any range of dates without reading its observations again.

A store holds one small quantile sketch (KLL) per place and UTC day, in a folder
per day. Sketches merge, so the percentiles of a week or of ten years come from
the days' sketches. Their size depends on ``accuracy`` and hardly on the number
of observations.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions.time import epoch_seconds, utc_date

ACCURACY = 800  # ranks are off by about 0.4% of the observations, and hardly ever by 1%
SKETCH_SCHEMA = "city string, sketch binary, day date"


def daily_sketches(observed: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """One sketch of the temperatures per ``city`` and UTC day of ``event_time``.

    Observations without a place, a time or a temperature (NaN included) take no part.
    """
    t = F.col("temperature")
    return (
        observed.where(F.col("city").isNotNull() & t.isNotNull() & ~F.isnan(t))
        .withColumn("day", utc_date(epoch_seconds("event_time")))
        .where(F.col("day").isNotNull())
        .groupBy("city", "day")
        .agg(F.kll_sketch_agg_double(t, F.lit(accuracy)).alias("sketch"))
        .select("city", "sketch", "day")
    )


def store_sketches(observed: DataFrame, path: str, accuracy: int = ACCURACY) -> None:
    """Write the sketches of all days that ``observed`` has; days that were stored before are replaced.

    So ``observed`` must hold whole days. Writing the same days again changes nothing, which
    also mends a write that was cut short.
    """
    (
        daily_sketches(observed, accuracy)
        .hint("rebalance", "day")
        .sortWithinPartitions("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SKETCH_SCHEMA).parquet(path)


def range_quantiles(
    sketches: DataFrame,
    ranges: Sequence[tuple[date, date]],
    quantiles: tuple[float, float, float] = (0.1, 0.5, 0.9),
    accuracy: int = ACCURACY,
) -> DataFrame:
    """Temperature percentiles per place for each range of dates, both ends included.

    Ranges may overlap. A place has a row for each range in which it was observed: ``first_day``,
    ``last_day``, ``n`` observations, and ``p10``, ``p50`` and ``p90``, which are observed values.
    Only the folders of days within the ranges are read.
    """
    if not ranges:
        raise ValueError("name at least one range of dates")
    spans = F.array(*(F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in ranges))
    merged = (
        sketches.where(F.col("day").between(min(a for a, _ in ranges), max(b for _, b in ranges)))
        .withColumn("span", F.explode(F.filter(spans, lambda s: F.col("day").between(s["first_day"], s["last_day"]))))
        .groupBy("city", "span")
        .agg(F.kll_merge_agg_double("sketch", F.lit(accuracy)).alias("sketch"))
    )
    ranks = F.array(*(F.lit(q) for q in quantiles))
    return merged.select(
        "city",
        "span.first_day",
        "span.last_day",
        F.kll_sketch_get_n_double("sketch").alias("n"),
        F.kll_sketch_get_quantile_double("sketch", ranks).alias("q"),
    ).select("city", "first_day", "last_day", "n", *(F.col("q")[i].alias(p) for i, p in enumerate(("p10", "p50", "p90"))))
