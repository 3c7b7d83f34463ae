"""Approximate reports for very long histories and very many places.

Each uses a mergeable sketch aggregate: every task summarises its rows into
a small fixed-size sketch, sketches merge across tasks, and a place holding a
third of all rows costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.time import utc_date

QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy


def temperature_quantiles(
    readings: DataFrame, quantiles: tuple[float, float, float] = (0.1, 0.5, 0.9), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per place (observed values)."""
    q = F.percentile_approx("temperature", list(quantiles), accuracy)
    return (
        readings.where(F.col("city").isNotNull() & F.col("temperature").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("city", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def approx_risk_quadrants(volatility: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Risk quadrants split at approximate medians of the place volatilities."""
    ctx = volatility.agg(
        F.percentile_approx("temp_volatility", 0.5, accuracy).alias("_tm"),
        F.percentile_approx("humidity_volatility", 0.5, accuracy).alias("_hm"),
    )

    def risk(c: str, m: str):
        return F.when(F.col(c).isNull(), F.lit(None).cast("string")).when(F.col(c) > F.col(m), "high").otherwise("low")

    return volatility.crossJoin(F.broadcast(ctx)).select(
        "city",
        "temp_volatility",
        "humidity_volatility",
        risk("temp_volatility", "_tm").alias("temp_risk"),
        risk("humidity_volatility", "_hm").alias("humidity_risk"),
    )


def daily_distinct_cities(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact row count and a HyperLogLog++ estimate of distinct places."""
    return (
        readings.where(F.col("timestamp").isNotNull())
        .withColumn("day", utc_date(F.col("timestamp")))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.approx_count_distinct("city", rsd).alias("distinct_cities"),
        )
    )


def heavy_hitter_cities(
    readings: DataFrame, min_share: float = 0.01, tracked: int = 10_000
) -> DataFrame:
    """Places holding at least ``min_share`` of the rows, with estimated row counts.

    A frequent-items sketch (``approx_top_k``) tracks ``tracked`` items; its
    count error is a small multiple of ``n / tracked``. Places are reported
    from three quarters of ``min_share`` up, so every place at ``min_share`` is
    kept and none under half of it is.
    """
    k = int(2 / min_share)
    named = readings.where(F.col("city").isNotNull())
    n = named.agg(F.count(F.lit(1)).alias("_n"))
    top = named.agg(F.expr(f"approx_top_k(city, {k}, {tracked})").alias("_top"))
    return (
        top.crossJoin(n)
        .select(F.explode("_top").alias("t"), "_n")
        .select(F.col("t.item").alias("city"), F.col("t.count").cast("long").alias("est_rows"), "_n")
        .where(F.col("est_rows") >= F.lit(0.75 * min_share) * F.col("_n"))
        .select("city", "est_rows", (F.col("est_rows") / F.col("_n")).alias("share"))
    )
