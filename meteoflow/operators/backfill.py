"""Every sliding window over the whole history, in batch.

A 30-minute window sliding every 5 minutes holds six 5-minute panes. Rows
are first reduced to one partial aggregate per (place, pane) -- sums, counts,
maxima and the latest non-NULL values with their ordering keys. The panes are
then dealt by place and stretch of time, and copied into the six windows that
contain each only where these are summed up: the copies never move between
tasks. Both shuffles are keyed by place and time, so a busy place spreads over
many tasks, and the number of tasks grows with the rows, so none outgrows its
memory.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.config import ActivityRules, AlertRules, WindowSpec
from meteoflow.operators import live as L

_MEANS = ("temperature", "humidity", "visibility", "cloudiness")
_LATEST = ("condition_main", "latitude", "longitude", "country", "timestamp_readable")

ROWS_PER_TASK = 1 << 16
# Panes of one place that share a task: six hours of 5 minutes. Only the panes at the edge are sent to two tasks.
STRETCH = 72


def tasks_for(rows: DataFrame) -> int:
    """How many tasks share the work on so many rows."""
    return max(1, math.ceil(rows.count() / ROWS_PER_TASK))


def in_windows(panes: DataFrame, pane: str, copies: int, tasks: int) -> DataFrame:
    """Each pane once per window that holds it. ``end`` numbers the pane after the window's last one.

    Rows of a place and window share a task, so that grouping by ``city``, ``stretch`` and ``end`` moves none.
    """
    first, last = F.col(pane) + 1, F.col(pane) + copies
    stretches = F.sequence(F.floor(first / STRETCH), F.floor(last / STRETCH))
    dealt = panes.withColumn("stretch", F.explode(stretches)).repartition(tasks, "city", "stretch")
    begin = F.col("stretch") * STRETCH
    return dealt.withColumn("end", F.explode(F.sequence(F.greatest(first, begin), F.least(last, begin + STRETCH - 1))))


def _latest_struct(c: str) -> Column:
    return F.when(F.col(c).isNotNull(), F.struct(F.col("timestamp"), F.col("seq"), F.col(c).alias("v")))


def sliding_window_summaries(readings: DataFrame, spec: WindowSpec = WindowSpec()) -> DataFrame:
    """Summary of every (sliding window, place) with at least one row; late rows included."""
    if spec.summary_minutes % spec.summary_step_minutes:
        raise ValueError("window size must be a multiple of the step")
    step = spec.summary_step_minutes * 60
    panes_per_window = spec.summary_minutes // spec.summary_step_minutes
    rows = readings.where(F.col("city").isNotNull() & F.col("timestamp").isNotNull()).withColumn(
        "_pane", F.floor(F.col("timestamp") / step)
    )
    partial_aggs = [F.max("wind_speed").alias("_wind")]
    for c in _MEANS:
        partial_aggs += [F.sum(c).alias(f"_s_{c}"), F.count(c).alias(f"_n_{c}")]
    for c in _LATEST:
        partial_aggs.append(F.max(_latest_struct(c)).alias(f"_l_{c}"))
    tasks = tasks_for(readings)
    panes = rows.repartition(tasks, "city", "_pane").groupBy("city", "_pane").agg(*partial_aggs)
    spread = in_windows(panes, "_pane", panes_per_window, tasks)
    final_aggs = [F.max("_wind").alias("wind_speed")]
    for c in _MEANS:
        final_aggs.append(F.try_divide(F.sum(f"_s_{c}"), F.sum(f"_n_{c}")).alias(c))
    for c in _LATEST:
        final_aggs.append(F.max(f"_l_{c}")["v"].alias(c))
    windows = spread.groupBy("city", "stretch", "end").agg(*final_aggs)
    start = F.timestamp_seconds((F.col("end") - panes_per_window) * step)
    end = F.timestamp_seconds(F.col("end") * step)
    return windows.select(
        start.alias("window_start"),
        end.alias("window_end"),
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


def activity_rank_history(summaries: DataFrame, rules: ActivityRules = ActivityRules()) -> DataFrame:
    """Top places per activity for every window of history."""
    ranked = L.top_cities(L.with_activity_points(summaries, rules))
    return ranked.select("window_end", "activity", "city", "points", "score")


def alert_history(summaries: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """How often each place carried each discomfort flag across all windows of history."""
    return (
        L.with_discomfort_flag(summaries, rules)
        .groupBy("city", "flag")
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
        )
    )
