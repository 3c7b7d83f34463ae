"""Data-quality and coverage reports over responses, places and readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.time import event_time, utc_date
from meteoflow.operators.ingest import usable_body
from meteoflow.operators.positions import with_prior_max
from meteoflow.schema import READINGS_COLUMNS


def response_status_summary(responses: DataFrame) -> DataFrame:
    """Per place asked for: requests, useful answers, client and server errors, last useful answer."""
    status = F.col("status")
    accepted = (status == 200) & usable_body("body")
    return responses.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
        (F.count_if(accepted) / F.count(F.lit(1))).alias("accept_ratio"),
        F.max(F.when(accepted, F.col("requested_at"))).alias("last_accepted_at"),
    )


def poll_coverage(places: DataFrame, readings: DataFrame) -> DataFrame:
    """Whether readings arrive under each polled name, and when the last one did.

    Readings are reduced to one row per returned name before the join, so the
    join sees one row per place on each side however busy a place is.
    """
    per_name = (
        readings.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("timestamp").alias("_last"))
    )
    joined = places.join(per_name, places["query_name"] == per_name["city"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.select(
        "place_id",
        "query_name",
        "active",
        n.alias("readings"),
        event_time(F.col("_last")).alias("last_event_time"),
        (n == 0).alias("silent"),
    )


def duplicate_readings_report(readings: DataFrame) -> DataFrame:
    """(place, reading time) pairs landed more than once, and whether the copies agree.

    Copies agree when the least and greatest row (all columns but ``seq``) are
    equal, NULL equal to NULL. Repeated pairs are found first with a hash
    aggregate over the key alone; only the rows of those pairs (a small
    share) go through the row comparison, which needs a sort-based aggregate.
    """
    keyed = readings.where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    repeated = (
        keyed.groupBy("city", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("copies") >= 2)
    )
    content = F.struct(*[F.col(c) for c in READINGS_COLUMNS if c != "seq"])
    agreement = (
        keyed.join(repeated.select("city", "timestamp"), ["city", "timestamp"], "left_semi")
        .groupBy("city", "timestamp")
        .agg(F.min(content).eqNullSafe(F.max(content)).alias("identical"))
    )
    return repeated.join(agreement, ["city", "timestamp"]).select(
        "city", "timestamp", "copies", "identical", "first_seq", "last_seq"
    )


def late_reading_audit(readings: DataFrame, delay_minutes: int = 10, block_rows: int = 1 << 16) -> DataFrame:
    """Readings that arrived behind a streaming watermark of ``delay_minutes``.

    In arrival (``seq``) order, the watermark of a reading is the greatest
    reading time among earlier arrivals, minus the delay. Streaming windows
    may miss such readings; batch views still count them.
    """
    timed = readings.where(F.col("timestamp").isNotNull()).select("seq", "city", "timestamp")
    with_max = with_prior_max(timed, "timestamp", "seq", "_prior", block_rows)
    wm = F.col("_prior") - delay_minutes * 60
    return with_max.where(F.col("timestamp") < wm).select(
        "seq",
        "city",
        event_time("timestamp").alias("event_time"),
        event_time(wm).alias("watermark"),
        (wm - F.col("timestamp")).cast("long").alias("lateness_seconds"),
    )


def daily_aggregates() -> list[Column]:
    """Aggregates of one place's day, shared by the batch summary and its stream."""
    return [
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.avg("temperature").alias("avg_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.max("wind_speed").alias("max_wind"),
        F.mode("condition_main", deterministic=True).alias("top_condition"),
    ]


def daily_city_summary(readings: DataFrame) -> DataFrame:
    """Per place and UTC day: count, temperature range and mean, mean humidity,
    peak wind and most frequent condition (ties to the least by code point).
    """
    return (
        readings.where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
        .withColumn("day", utc_date(F.col("timestamp")))
        .groupBy("city", "day")
        .agg(*daily_aggregates())
    )
