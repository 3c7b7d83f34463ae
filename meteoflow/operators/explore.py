"""Exploration over the whole observation history: place order, series, logs and means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteoflow.functions.time import event_time, floor_time, hour_of_day, readable_time, weekday_monday0
from meteoflow.operators.positions import with_position


def _first_seen_key() -> F.Column:
    ts = F.col("timestamp")
    return F.struct(ts.isNull().alias("no_time"), ts.alias("t"), F.col("seq").alias("s"))


def distinct_cities_first_seen(readings: DataFrame) -> DataFrame:
    """Every place in order of first appearance by (time, seq); untimed rows come last."""
    firsts = (
        readings.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.min(_first_seen_key()).alias("k"))
        .select(
            "city",
            F.col("k")["no_time"].alias("_no_time"),
            F.col("k")["t"].alias("_t"),
            event_time(F.col("k")["t"]).alias("first_event_time"),
            F.col("k")["s"].alias("first_seq"),
        )
    )
    ordered = with_position(firsts, [F.col("_no_time"), F.col("_t"), F.col("first_seq")])
    return ordered.select("position", "city", "first_event_time", "first_seq")


def default_cities(readings: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` places by first appearance, as a one-column table of at most ``n`` rows."""
    return (
        readings.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.min(_first_seen_key()).alias("k"))
        .orderBy("k")
        .limit(n)
        .select("city")
    )


def select_cities(readings: DataFrame, cities: Sequence[str] | None = None, n_default: int = 3) -> DataFrame:
    """Rows of the given places (exact names); default the first ``n_default`` to appear.

    An explicit list becomes a literal ``IN`` filter that reaches the scan; the
    default set is a semi-join against a table of at most ``n_default`` rows.
    """
    if cities is not None:
        return readings.where(F.col("city").isin(list(cities)))
    chosen = default_cities(readings, n_default)
    return readings.join(F.broadcast(chosen), "city", "left_semi")


def city_comparison_series(readings: DataFrame, cities: Sequence[str] | None = None) -> DataFrame:
    """Time series of the chosen places, no resampling; ``position`` by (time, place, seq)."""
    rows = select_cities(readings, cities).where(F.col("timestamp").isNotNull())
    series = rows.select(
        "city",
        "seq",
        "timestamp",
        event_time("timestamp").alias("event_time"),
        "timestamp_readable",
        "temperature",
        "humidity",
        hour_of_day(F.col("timestamp")).alias("hour_of_day"),
    )
    ordered = with_position(series, [F.col("timestamp"), F.col("city"), F.col("seq")])
    return ordered.select(
        "position", "city", "seq", "event_time", "timestamp_readable", "temperature", "humidity", "hour_of_day"
    )


def city_recent_log(readings: DataFrame, n: int = 20) -> DataFrame:
    """Each place's ``n`` newest readings by (time, seq), numbered oldest first.

    The ranking window is limited per place before the shuffle
    (``WindowGroupLimit``), so a very busy place ships only its top rows.
    """
    newest_first = Window.partitionBy("city").orderBy(F.col("timestamp").desc(), F.col("seq").desc())
    kept = (
        readings.where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
        .withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") <= n)
    )
    oldest_first = Window.partitionBy("city").orderBy(F.col("timestamp"), F.col("seq"))
    return kept.withColumn("position", F.row_number().over(oldest_first).cast("int")).select(
        "city", "position", "seq", "timestamp_readable", "temperature", "humidity", "wind_speed"
    )


def mean_temperature(readings: DataFrame, cities: Sequence[str] | None = None, z: float = 1.96) -> DataFrame:
    """Mean temperature per place with a normal-approximation interval ``mean -/+ z * s / sqrt(n)``."""
    rows = readings if cities is None else readings.where(F.col("city").isin(list(cities)))
    stats = (
        rows.where(F.col("city").isNotNull() & F.col("temperature").isNotNull())
        .groupBy("city")
        .agg(
            F.count("temperature").alias("n"),
            F.avg("temperature").alias("mean_temperature"),
            F.stddev_samp("temperature").alias("_s"),
        )
    )
    half = F.when(F.col("n") >= 2, F.lit(z) * F.col("_s") / F.sqrt(F.col("n")))
    return stats.select(
        "city",
        "n",
        "mean_temperature",
        (F.col("mean_temperature") - half).alias("ci_low"),
        (F.col("mean_temperature") + half).alias("ci_high"),
    )


def wind_humidity_points(readings: DataFrame, cities: Sequence[str] | None = None) -> DataFrame:
    """Wind speed against humidity for the chosen places, NULLs and repeats included."""
    return select_cities(readings, cities).select("seq", "city", "wind_speed", "humidity")


def preview(readings: DataFrame, n: int = 8) -> DataFrame:
    """A quick look at ``n`` stored readings (which ones is not defined)."""
    return readings.select(
        "city", "temperature", "humidity", "wind_speed", "condition_main", "timestamp_readable", "seq"
    ).limit(n)


def time_columns(readings: DataFrame) -> DataFrame:
    """UTC time columns derived from each reading's Unix time."""
    ts = F.col("timestamp")
    et = event_time(ts)
    return readings.select(
        "seq",
        et.alias("event_time"),
        readable_time(ts).alias("readable"),
        hour_of_day(ts).alias("hour"),
        weekday_monday0(ts).alias("day_of_week"),
        floor_time(et, 5).alias("floor_5min"),
        floor_time(et, 15).alias("floor_15min"),
    )
