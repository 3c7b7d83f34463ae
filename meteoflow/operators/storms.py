"""Storms: severe readings joined by chains of short steps in space and time.

Readings are never compared with each other. The sphere is cut into cells no wider than a step, so
all readings of a cell that follow each other closely belong together: a spell. Two spells are linked
if they meet in time and their places are near enough. The boxes around their places decide most
pairs. The others are cut into the spells of smaller cells, and in the end into those of single positions,
whose distance is exact. So the work grows with the time and area that storms cover.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteoflow.config import AlertRules
from meteoflow.functions.time import event_time, in_calendar
from meteoflow.operators.components import connected_components
from meteoflow.operators.nearest import AXES, EARTH_RADIUS_KM, is_position, unit_vector
from meteoflow.session import use_checkpoint_dir

# Smaller cells have a quarter of the width.
FINER = 4
# Spells are compared within days, so a place's long history is never paired with another's as a whole.
DAY = 86_400


def _index(axis: str, side: int) -> Column:
    """Number of the slice along one axis, of ``side`` slices from -1 to 1."""
    return F.least(F.floor((F.col(axis) + 1) / 2 * side), F.lit(side - 1)).cast("long")


def _cell(side: int) -> Column:
    return F.struct(*[_index(a, side).alias(a) for a in AXES])


def _with_start(rows: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Add ``start``, the first reading's ``seq`` and time of the spell that each pane of time is in.

    Panes are as long as the gap, so the readings of one always belong together.
    """
    order = Window.partitionBy(*keys).orderBy("pane")
    fresh = F.coalesce(F.col("first") - F.lag("last").over(order) >= gap, F.lit(True))
    begin = F.when(F.col("fresh"), F.struct("seq", "first"))
    return rows.withColumn("fresh", fresh).withColumn("start", F.last(begin, ignorenulls=True).over(order)).drop("fresh")


def _spells(panes: DataFrame, outer: Column, inner: Column, gap: int) -> DataFrame:
    """Spells of the inner cells, with the box around their places, once for each day that they reach."""
    keys = ["root", "outer", "inner"]
    sides = [f(a).alias(f"{n}_{a}") for a in AXES for n, f in (("low", F.min), ("high", F.max))]
    merged = [f(f"{n}_{a}").alias(f"{n}_{a}") for a in AXES for n, f in (("low", F.min), ("high", F.max))]
    times = [F.min("first").alias("first"), F.max("last").alias("last")]
    by_pane = panes.groupBy("root", outer.alias("outer"), inner.alias("inner"), "pane").agg(F.min("seq").alias("seq"), *times, *sides)
    spells = _with_start(by_pane, keys, gap).groupBy(*keys, "start").agg(*times, *merged)
    days = F.sequence(F.floor(F.col("first") / DAY), F.floor((F.col("last") + gap - 1) / DAY))
    return spells.drop("start").withColumn("day", F.explode(days))


def _square(distances: list[Column]) -> Column:
    return sum((d * d for d in distances), F.lit(0.0))


def _judged(a: DataFrame, b: DataFrame, on: Column, gap: int, reach: float) -> DataFrame:
    """Pairs of spells that meet in time and may be near enough; ``sure`` if all of their places are."""

    def gaps(low: str, high: str) -> list[Column]:
        return [F.col(f"a.{high}_{x}") - F.col(f"b.{low}_{x}") for x in AXES]

    meet = (F.col("a.first") < F.col("b.last") + gap) & (F.col("b.first") < F.col("a.last") + gap)
    # Both reach the day on which the later one begins, so a pair is found once.
    once = F.col("a.day") == F.floor(F.greatest("a.first", "b.first") / DAY)
    up, down = gaps("low", "high"), gaps("high", "low")
    near = _square([F.greatest(-u, d, F.lit(0.0)) for u, d in zip(up, down, strict=True)])
    far = _square([F.greatest(F.abs(u), F.abs(d)) for u, d in zip(up, down, strict=True)])
    pairs = a.alias("a").join(b.alias("b"), on & (F.col("a.day") == F.col("b.day")) & meet & once)
    found = pairs.select(
        F.col("a.root").alias("a"), F.col("b.root").alias("b"), F.col("a.inner").alias("cell_a"), F.col("b.inner").alias("cell_b"),
        near.alias("near"), (far <= reach).alias("sure"),
    )
    return found.where(F.col("near") <= reach).groupBy("a", "b", "cell_a", "cell_b").agg(F.max("sure").alias("sure"))


def storm_regions(readings: DataFrame, within_km: float = 500.0, gap_minutes: int = 30, rules: AlertRules = AlertRules()) -> DataFrame:
    """One row per storm: severe readings joined by steps of at most ``within_km`` and less than ``gap_minutes``.

    Readings without a place, a time or a valid position are left out; ``seq`` must be unique. A storm
    is named by its least ``seq``, and began at the place of its earliest reading.
    """
    use_checkpoint_dir(readings.sparkSession)
    gap, chord = gap_minutes * 60, 2 * math.sin(min(within_km / EARTH_RADIUS_KM, math.pi) / 2)
    reach = chord * chord
    # A cell's longest diagonal is no longer than a step.
    side = math.floor(2 * math.sqrt(3) / chord) + 1
    latitude, longitude, at = F.col("latitude"), F.col("longitude"), F.col("timestamp")
    severe = readings.where(
        F.col("condition_main").isin(list(rules.severe_conditions))
        & F.col("city").isNotNull()
        & in_calendar(at).isNotNull()
        & is_position(latitude, longitude)
    )
    panes = severe.groupBy("latitude", "longitude", "city", F.floor(at / gap).alias("pane")).agg(
        F.min("seq").alias("seq"),
        F.min(at).alias("first"),
        F.max(at).alias("last"),
        F.min(F.struct(at, "seq")).alias("earliest"),
        F.count(F.lit(1)).alias("readings"),
        F.max("wind_speed").alias("max_wind"),
    )
    panes = panes.select("*", *unit_vector(latitude, longitude)).withColumn("cell", _cell(side))
    of_cells = panes.groupBy("cell", "pane").agg(F.min("seq").alias("seq"), F.min("first").alias("first"), F.max("last").alias("last"))
    roots = _with_start(of_cells, ["cell"], gap).select("cell", "pane", F.col("start.seq").alias("root"))
    panes = panes.join(roots, ["cell", "pane"]).checkpoint()

    whole = _spells(panes, F.lit(0), F.col("cell"), gap)
    steps = range(-math.ceil(chord / 2 * side), math.ceil(chord / 2 * side) + 1)
    around = [F.struct(*[(F.col("inner")[a] + d).alias(a) for a, d in zip(AXES, move, strict=True)]) for move in itertools.product(steps, repeat=3)]
    beside = whole.withColumn("beside", F.explode(F.array(*around)))
    on = (F.col("a.beside") == F.col("b.inner")) & (F.col("a.root") < F.col("b.root"))
    judged = _judged(beside, whole, on, gap, reach).checkpoint()
    links = judged.where("sure").select("a", "b")
    for outer, inner in (("cell", _cell(side * FINER)), (_cell(side * FINER), F.struct("latitude", "longitude"))):
        linked = judged.where("sure").select("a", "b").distinct()
        left = judged.where("NOT sure").join(linked, ["a", "b"], "left_anti").alias("open")
        parts = _spells(panes, F.col(outer) if isinstance(outer, str) else outer, inner, gap)
        first = parts.alias("p").join(left, (F.col("p.root") == F.col("open.a")) & (F.col("p.outer") == F.col("open.cell_a")))
        first = first.select("p.*", F.col("open.b").alias("other"), F.col("open.cell_b").alias("other_cell"))
        on = (F.col("a.other") == F.col("b.root")) & (F.col("a.other_cell") == F.col("b.outer"))
        judged = _judged(first, parts, on, gap, reach).checkpoint()
        links = links.union(judged.where("sure").select("a", "b"))

    storms = connected_components(links.distinct())
    named = panes.join(storms, panes["root"] == storms["node"], "left").withColumn("storm", F.coalesce("component", "root"))
    return (
        named.groupBy("storm")
        .agg(
            F.min("seq").alias("storm_id"),
            event_time(F.min("first")).alias("started_at"),
            event_time(F.max("last")).alias("ended_at"),
            F.min_by("city", "earliest").alias("first_city"),
            F.count_distinct("city").alias("cities"),
            F.sum("readings").alias("readings"),
            F.max("max_wind").alias("max_wind"),
        )
        .drop("storm")
    )
