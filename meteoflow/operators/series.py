"""Time series of places: the newest reading before a moment, and even hourly series with short gaps filled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteoflow.functions.time import event_time, floor_epoch, in_calendar

MEASURES = ("temperature", "humidity", "wind_speed")


def with_latest_before(moments: DataFrame, readings: DataFrame, city: str, at: str, columns: tuple[str, ...], block_minutes: int = 60) -> DataFrame:
    """Add ``latest``: the given columns of the city's newest reading at or before each moment.

    Of readings at one time the last to arrive (by ``seq``) counts. ``latest`` is NULL without an
    earlier reading, and for moments without a city or time.

    A busy city is cut into blocks of time, each sorted on its own. What a block knows from the
    blocks before it is their newest reading, so one city's readings never meet in one task.
    """
    block = floor_epoch(F.unix_seconds("at"), block_minutes)
    row = F.struct(*[F.col(c) for c in moments.columns])
    known = F.col(city).isNotNull() & F.col(at).isNotNull()
    asked = moments.where(known).select(F.col(city).alias("city"), F.col(at).alias("at"), row.alias("row"))
    value = F.struct(*[F.col(c) for c in columns])
    heard = readings.where(F.col("city").isNotNull()).select("city", event_time("timestamp").alias("at"), "seq", value.alias("value")).where("at IS NOT NULL")

    newest = heard.groupBy("city", block.alias("block")).agg(F.max_by("value", F.struct("at", "seq")).alias("value"))
    blocks = newest.unionByName(asked.select("city", block.alias("block")).distinct(), allowMissingColumns=True)
    blocks = blocks.groupBy("city", "block").agg(F.first("value", ignorenulls=True).alias("value"))
    earlier = Window.partitionBy("city").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("city", "block", F.last("value", ignorenulls=True).over(earlier).alias("carried"))

    # Readings sort before moments of the same time, as those have no ``seq``.
    both = heard.unionByName(asked, allowMissingColumns=True).withColumn("block", block)
    within = Window.partitionBy("city", "block").orderBy("at", F.col("seq").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("own", F.last("value", ignorenulls=True).over(within)).where(F.col("row").isNotNull())
    told = found.join(carried, ["city", "block"], "left").select("row.*", F.coalesce("own", "carried").alias("latest"))
    return told.unionByName(moments.where(~known), allowMissingColumns=True)


def reading_age_at_poll(responses: DataFrame, readings: DataFrame) -> DataFrame:
    """For each poll of a place, the newest reading known by then and its age in seconds."""
    polls = responses.select("response_id", "place_id", "requested_city", "requested_at")
    told = with_latest_before(polls, readings, "requested_city", "requested_at", ("timestamp", "temperature", "condition_main"))
    last = F.col("latest")
    return told.select(
        *polls.columns,
        event_time(last["timestamp"]).alias("reading_at"),
        (F.unix_seconds("requested_at") - last["timestamp"]).alias("age_seconds"),
        last["temperature"].alias("temperature"),
        last["condition_main"].alias("condition_main"),
    )


def _on_line(measure: str, most_hours: int) -> Column:
    """The value at ``hour`` on the line between the nearest known hours, if these are near enough."""
    before, after = F.col(f"{measure}_before"), F.col(f"{measure}_after")
    span = after["hour"] - before["hour"]
    share = (F.col("hour") - before["hour"]) / span
    return F.when(span <= 3600 * most_hours, before["value"] + (after["value"] - before["value"]) * share)


def hourly_series(readings: DataFrame, most_hours: int = 24) -> DataFrame:
    """Hourly means per place, with the hours of short gaps added and missing values on a straight line.

    ``readings`` counts the hour's rows, 0 in a gap. A gap is filled if the hours on both its sides
    are at most ``most_hours`` apart; so is a missing value, by the nearest hours that have one.
    Windows per place see hours, not readings.
    """
    hour = floor_epoch(F.col("timestamp"), 60)
    timed = readings.where(F.col("city").isNotNull() & in_calendar(F.col("timestamp")).isNotNull())
    hourly = timed.groupBy("city", hour.alias("hour")).agg(F.count(F.lit(1)).alias("readings"), *[F.avg(m).alias(m) for m in MEASURES])

    order = Window.partitionBy("city").orderBy("hour")
    following = F.lead("hour").over(order)
    last = F.when(following - F.col("hour") <= 3600 * most_hours, following - 3600).otherwise(F.col("hour"))
    grid = hourly.withColumn("last", last).withColumn("each", F.explode(F.sequence("hour", "last", F.lit(3600).cast("long"))))
    own = F.col("each") == F.col("hour")
    even = grid.select(
        "city",
        F.col("each").alias("hour"),
        F.when(own, F.col("readings")).otherwise(0).alias("readings"),
        *[F.when(own, F.col(m)).alias(m) for m in MEASURES],
    )

    back = Window.partitionBy("city").orderBy(F.desc("hour"))
    for m in MEASURES:
        known = F.when(F.col(m).isNotNull(), F.struct("hour", F.col(m).alias("value")))
        even = even.withColumn(f"{m}_before", F.last(known, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    for m in MEASURES:
        known = F.when(F.col(m).isNotNull(), F.struct("hour", F.col(m).alias("value")))
        even = even.withColumn(f"{m}_after", F.last(known, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0)))
    lines = {m: _on_line(m, most_hours) for m in MEASURES}
    return even.select(
        "city",
        F.timestamp_seconds("hour").alias("hour"),
        "readings",
        *[F.coalesce(F.col(m), line).alias(m) for m, line in lines.items()],
        (F.col("temperature").isNull() & lines["temperature"].isNotNull()).alias("temperature_filled"),
    )
