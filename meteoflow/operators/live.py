"""Live views over the newest readings: the map snapshot, the scoring summary,
activity recommendations and discomfort alerts.

"Now" is the newest reading time over all places (the anchor), not the wall
clock, aligned to the window grid. The anchor is one scalar; it is fetched
first so that the window bounds reach the Parquet scan as literal filters
(and prune ``event_date`` partitions when the table has them). A bound taken
from a join or subquery would not be pushed into the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.config import ActivityRules, AlertRules, SeverityRules, WindowSpec
from meteoflow.functions import rules as R
from meteoflow.functions.text import observation_label, percent_label
from meteoflow.functions.time import event_time, floor_epoch
from meteoflow.operators.nearest import with_nearest
from meteoflow.operators.positions import with_position
from meteoflow.schema import READINGS_COLUMNS
from meteoflow.session import use_checkpoint_dir

ORDER_KEY = ("timestamp", "seq")
ACTIVITIES = ("outdoor", "leisure", "beach")


def latest_epoch(readings: DataFrame) -> int | None:
    """Greatest reading time (Unix seconds) over all places; None when no row has a time.

    On a table partitioned by ``event_date`` (the UTC date of the reading) the
    newest reading lies in the newest date folder. Its name tells the date, so
    only that folder's time column is read; all are, if it holds no reading.
    """
    newest = F.max("timestamp").alias("t")
    if "event_date" in readings.columns:
        days = {d for f in readings.inputFiles() for d in re.findall(r"/event_date=(\d{4}-\d\d-\d\d)/", f)}
        if days:
            latest = readings.where(F.col("event_date") == F.lit(max(days)).cast("date")).agg(newest).first()["t"]
            if latest is not None:
                return latest
    return readings.agg(newest).first()["t"]


def window_anchor(readings: DataFrame, spec: WindowSpec = WindowSpec()) -> DataFrame:
    """One row: the newest reading time and its floors to the scoring and map grids.

    No row when no reading has a time.
    """
    t = F.col("latest")
    return (
        readings.agg(F.max("timestamp").alias("latest"))
        .where(t.isNotNull())
        .select(
            event_time(t).alias("latest_event_time"),
            F.timestamp_seconds(floor_epoch(t, spec.summary_step_minutes)).alias("anchor_5min"),
            F.timestamp_seconds(floor_epoch(t, spec.snapshot_minutes)).alias("anchor_15min"),
        )
    )


def _anchor(latest: int, minutes: int) -> int:
    step = minutes * 60
    return (latest // step) * step


def _date_bounds(df: DataFrame, lo: int, hi: int) -> Column:
    """Extra filter on the date partition column, so only the folders of the window are listed."""
    if "event_date" not in df.columns:
        return F.lit(True)
    return F.col("event_date").between(
        F.date_from_unix_date(F.lit(lo // 86400)), F.date_from_unix_date(F.lit(hi // 86400))
    )


def _empty_with_window_end(readings: DataFrame) -> DataFrame:
    return readings.where(F.lit(False)).withColumn("window_end", F.lit(None).cast("timestamp"))


def snapshot_window_rows(
    readings: DataFrame, spec: WindowSpec = WindowSpec(), as_of: int | None = None
) -> DataFrame:
    """Rows of the map window ``[A - 15 min, A]``, both ends included, plus ``window_end = A``.

    ``A`` is the newest reading time (or ``as_of``, Unix seconds) floored to
    the 15-minute grid. Repeated readings and NULL places are kept.
    """
    latest = as_of if as_of is not None else latest_epoch(readings)
    if latest is None:
        return _empty_with_window_end(readings)
    hi = _anchor(latest, spec.snapshot_minutes)
    lo = hi - spec.snapshot_minutes * 60
    ts = F.col("timestamp")
    return readings.where((ts >= lo) & (ts <= hi) & _date_bounds(readings, lo, hi)).withColumn(
        "window_end", F.timestamp_seconds(F.lit(hi))
    )


def trailing_window_rows(
    readings: DataFrame, spec: WindowSpec = WindowSpec(), as_of: int | None = None
) -> DataFrame:
    """Rows of the scoring window ``[A - 30 min, A)``, end excluded, plus ``window_end = A``.

    ``A`` is the newest reading time floored to the 5-minute grid, so the
    newest reading itself is inside only when it lies before ``A``.
    """
    latest = as_of if as_of is not None else latest_epoch(readings)
    if latest is None:
        return _empty_with_window_end(readings)
    hi = _anchor(latest, spec.summary_step_minutes)
    lo = hi - spec.summary_minutes * 60
    ts = F.col("timestamp")
    return readings.where((ts >= lo) & (ts < hi) & _date_bounds(readings, lo, hi)).withColumn(
        "window_end", F.timestamp_seconds(F.lit(hi))
    )


def latest_non_null(c: str, order: tuple[str, ...] = ORDER_KEY) -> Column:
    """Aggregate: the value of ``c`` from the latest row (by ``order``) where ``c`` is not NULL.

    The ordering key is NULL where the value is NULL, so those rows never win.
    """
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in order])))


def summary_aggregates() -> list[Column]:
    """Per-place window aggregates shared by the batch summary and the summary stream."""
    return [
        F.avg("temperature").alias("temperature"),
        F.avg("humidity").alias("humidity"),
        F.max("wind_speed").alias("wind_speed"),
        F.avg("visibility").alias("visibility"),
        F.avg("cloudiness").alias("cloudiness"),
        latest_non_null("condition_main").alias("condition_main"),
        latest_non_null("latitude").alias("latitude"),
        latest_non_null("longitude").alias("longitude"),
        latest_non_null("country").alias("country"),
        latest_non_null("timestamp_readable").alias("timestamp_readable"),
    ]


SUMMARY_COLUMNS = (
    "window_end",
    "city",
    "temperature",
    "humidity",
    "wind_speed",
    "visibility",
    "cloudiness",
    "condition_main",
    "latitude",
    "longitude",
    "country",
    "timestamp_readable",
)


def summarize_window(rows: DataFrame) -> DataFrame:
    """Per (window_end, city): means of temperature, humidity, visibility and cloudiness,
    peak wind, and the latest non-NULL condition, position, country and time text.

    Rows without a place are left out. Repeated readings count each time.
    """
    return (
        rows.where(F.col("city").isNotNull())
        .groupBy("window_end", "city")
        .agg(*summary_aggregates())
        .select(*SUMMARY_COLUMNS)
    )


def window_summary(readings: DataFrame, spec: WindowSpec = WindowSpec(), as_of: int | None = None) -> DataFrame:
    """Summary of the latest trailing scoring window, one row per place."""
    return summarize_window(trailing_window_rows(readings, spec, as_of))


def latest_per_city(rows: DataFrame, columns: tuple[str, ...] = READINGS_COLUMNS) -> DataFrame:
    """The newest whole row per (window_end, city) by (time, seq); a NULL place is one group.

    An aggregate rather than a ranking window: partial aggregation keeps only
    one row per place per task before the shuffle, so a very busy place does
    not send all its rows to one task.
    """
    others = [c for c in columns if c != "city"]
    newest = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(o) for o in ORDER_KEY]))
    return (
        rows.groupBy("window_end", "city")
        .agg(newest.alias("r"))
        .select("city", *[F.col("r")[c].alias(c) for c in others], "window_end")
    )


def live_weather_map(
    readings: DataFrame,
    spec: WindowSpec = WindowSpec(),
    rules: SeverityRules = SeverityRules(),
    as_of: int | None = None,
) -> DataFrame:
    """Newest reading of each place in the latest map window, with its marker colour."""
    rows = snapshot_window_rows(readings.where(F.col("timestamp").isNotNull()), spec, as_of)
    return latest_per_city(rows).withColumn("colour", R.severity_colour("condition_main", rules))


def observation_labels(map_rows: DataFrame) -> DataFrame:
    """A readable marker label per map row."""
    return map_rows.select("city", "seq", observation_label().alias("label"))


def with_eligibility(summary: DataFrame, rules: ActivityRules = ActivityRules()) -> DataFrame:
    """Mark beach places and places excluded from outdoor exploration; no row is removed.

    The place lists are small literal parameters, compiled into a hash-set test.
    """
    return summary.withColumn(
        "is_beach", F.coalesce(F.col("city").isin(list(rules.beach_cities)), F.lit(False))
    ).withColumn(
        "outdoor_excluded", F.coalesce(F.col("city").isin(list(rules.outdoor_excluded)), F.lit(False))
    )


def with_activity_points(summary: DataFrame, rules: ActivityRules = ActivityRules()) -> DataFrame:
    """Add outdoor, leisure and beach points (integers 0-100; beach NULL off the beach list)."""
    return (
        summary.withColumn("outdoor_points", R.outdoor_points(rules=rules))
        .withColumn("leisure_points", R.leisure_points(rules=rules))
        .withColumn("beach_points", R.beach_points(rules=rules))
    )


def top_cities(scored: DataFrame, keys: tuple[str, ...] = ("window_end",)) -> DataFrame:
    """Per window and activity, every place tied at the best non-NULL points (even 0).

    The best points are one short row per window (105,120 in a year), so they go
    to every task. Places are compared with them where they are: they aren't
    shuffled, and a window's places are never gathered in one ranking task.
    """
    best = scored.groupBy(*keys).agg(*[F.max(f"{a}_points").alias(f"best_{a}") for a in ACTIVITIES])
    tied = [
        F.struct(F.lit(a).alias("activity"), F.when(F.col(f"{a}_points") == F.col(f"best_{a}"), F.col(f"{a}_points")).alias("points"))
        for a in ACTIVITIES
    ]
    stacked = scored.join(F.broadcast(best), list(keys)).select(
        *keys, "city", "temperature", "humidity", "wind_speed", F.explode(F.array(*tied)).alias("s")
    )
    return stacked.where(F.col("s.points").isNotNull()).select(
        *keys,
        "s.activity",
        "city",
        "temperature",
        "humidity",
        "wind_speed",
        "s.points",
        percent_label(F.col("s.points")).alias("score"),
    )


def with_discomfort_flag(summary: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    return summary.withColumn("flag", R.discomfort_flag(rules=rules))


def discomfort_alerts(summary: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """One flag per summarised place."""
    return with_discomfort_flag(summary, rules).select(
        "window_end", "city", "temperature", "humidity", "condition_main", "flag"
    )


def severe_alerts(alerts: DataFrame) -> DataFrame:
    """The severe-weather feed: places flagged ``Severe Weather``.

    The flag is written as a constant, so that means which only tell the other flags apart aren't computed.
    """
    return alerts.where(F.col("flag") == "Severe Weather").select("window_end", "city", F.lit("Severe Weather").alias("flag"))


def comfortable_alternatives(summary: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """For each place in severe weather, the nearest comfortable place and how far it is.

    ``summary`` holds one window. Places with exactly the same position as the severe one are
    the same place under another name, and no alternative.
    """
    use_checkpoint_dir(summary.sparkSession)
    flagged = with_discomfort_flag(summary, rules).select("window_end", "city", "condition_main", "flag", "latitude", "longitude").checkpoint()
    severe, comfortable = (flagged.where(F.col("flag") == flag) for flag in ("Severe Weather", "Comfortable"))
    found = with_nearest(severe, comfortable.withColumnRenamed("city", "alternative"), "city", "alternative")
    return found.select("window_end", "city", "condition_main", F.col("nearest").alias("alternative"), "distance_km")


def discomfort_city_lists(alerts: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """Per listed flag (Hot, Cold, Humid), its places once each in code-point order."""
    return (
        alerts.where(F.col("flag").isin(list(rules.listed_flags)))
        .groupBy("flag")
        .agg(F.array_sort(F.collect_set("city")).alias("cities"))
    )


def discomfort_board(alerts: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """Hot, Cold and Humid place columns side by side, padded with empty text.

    Row ``i`` holds the ``i``-th place (code-point order) of each list. Places are
    numbered over all lists at once, so that no task sorts a whole list.
    """
    flags = list(rules.listed_flags)
    listed = alerts.where(F.col("flag").isin(flags)).select("flag", "city").distinct()
    numbered = with_position(listed, [F.col("flag"), F.col("city")])
    before = numbered.groupBy("flag").agg((F.min("position") - 1).alias("before"))
    ranked = numbered.join(F.broadcast(before), "flag").withColumn("position", F.col("position") - F.col("before"))
    board = ranked.groupBy("position").pivot("flag", flags).agg(F.first("city"))
    return board.select(
        F.col("position").cast("int").alias("position"),
        *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in flags],
    )


def humidity_intensity(summary: DataFrame) -> DataFrame:
    """Each place's humidity relative to the least humid place: ``(h - m) / (100 - m)``.

    ``m`` is one scalar; it is attached with a broadcast of a one-row table.
    Every intensity is 0 when ``m`` is 100; a NULL humidity gives NULL.
    """
    h = F.col("humidity")
    intensity = F.when(h.isNull(), F.lit(None).cast("double")).when(
        F.col("m") == 100, F.lit(0.0)
    ).otherwise((h - F.col("m")) / (F.lit(100.0) - F.col("m")))
    with_min = summary.crossJoin(F.broadcast(summary.agg(F.min("humidity").alias("m"))))
    return with_min.select("window_end", "city", "temperature", "humidity", intensity.alias("intensity"))
