"""The nearest of many places on the globe, exactly, for any number of places on both sides.

Places are points of the unit sphere in space, so neither the poles nor the 180th meridian is a
special case. A cube around the sphere is cut into cells, each into smaller ones, and every cell
that holds a place knows the box around its places. A search begins with all of the largest cells.
At each level it drops the cells whose box lies farther away than the far corner of another one,
and goes on in the cells within those left. Only the places of the few smallest cells that remain
are measured. All steps are joins on cell numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteoflow.session import use_checkpoint_dir

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
# Cells are cut in four along each axis. The smallest are about 3 km wide.
LEVELS = 6
# Few enough cells touch the sphere down to this level (under 30,000) to be sent to every executor.
SMALL_LEVELS = 3
# Rounding can't make a near place look farther than a far one by more than this, as a square on the unit sphere.
SLACK = 1e-12


def is_position(latitude: Column, longitude: Column) -> Column:
    """True for a latitude and longitude on the globe; false if either is NULL."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def unit_vector(latitude: Column, longitude: Column) -> list[Column]:
    """The position as a point of the unit sphere, in columns x, y and z."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def great_circle_km(a: list[Column], b: list[Column]) -> Column:
    """Distance on the globe between two points of the unit sphere, exact to well under a millimetre."""
    cross = [a[i] * b[j] - a[j] * b[i] for i, j in ((1, 2), (2, 0), (0, 1))]
    dot = sum((p * q for p, q in zip(a, b, strict=True)), F.lit(0.0))
    return EARTH_RADIUS_KM * F.atan2(F.sqrt(sum((c * c for c in cross), F.lit(0.0))), dot)


def _cell(level: int) -> Column:
    """Number of the cell that a point is in; the whole cube is one cell at level 0."""
    side = 4**level
    index = [F.least(F.floor((F.col(c) + 1) / 2 * side), F.lit(side - 1)) for c in AXES]
    return reduce(lambda number, i: number * side + i, index, F.lit(0).cast("long"))


def _boxes(places: DataFrame, level: int) -> DataFrame:
    """The box around the places of each cell, and the cell of the level above that it is in."""
    sides = [f(c).alias(f"{n}_{c}") for c in AXES for n, f in (("least", F.min), ("most", F.max))]
    return places.groupBy(_cell(level - 1).alias("cell"), _cell(level).alias("inner")).agg(F.count(F.lit(1)).alias("places"), *sides)


def _square(distances: list[Column]) -> Column:
    return sum((d * d for d in distances), F.lit(0.0))


def with_nearest(rows: DataFrame, places: DataFrame, key: str, name: str, elsewhere: bool = True) -> DataFrame:
    """Add to each row the nearest place: ``nearest`` and ``distance_km``.

    Both tables have ``latitude`` and ``longitude``; ``key`` is unique in ``rows``, and ``name`` is
    the column of ``places`` that ``nearest`` holds. If ``elsewhere``, places with exactly the position
    of the row are left out. Ties go to the least name. Both columns are NULL if the row has no valid position or
    no place is left; places without a valid position are ignored.
    """
    use_checkpoint_dir(rows.sparkSession)
    latitude, longitude = F.col("latitude"), F.col("longitude")
    known = places.where(is_position(latitude, longitude)).groupBy("latitude", "longitude").agg(F.min(name).alias("nearest"))
    known = known.select("nearest", "latitude", "longitude", *unit_vector(latitude, longitude)).checkpoint()

    searched = rows.where(is_position(latitude, longitude)).select(F.col(key).alias("key"), "latitude", "longitude", *unit_vector(latitude, longitude))
    left = searched.withColumn("cell", F.lit(0).cast("long")).withColumn("bound", F.lit(float("inf")))
    for level in range(1, LEVELS + 1):
        boxes = _boxes(known, level)
        inside = left.join(F.broadcast(boxes) if level <= SMALL_LEVELS else boxes, "cell")
        sides = [(F.col(c), F.col(f"least_{c}"), F.col(f"most_{c}")) for c in AXES]
        near = _square([F.greatest(low - x, x - high, F.lit(0.0)) for x, low, high in sides])
        far = _square([F.greatest(F.abs(x - low), F.abs(x - high)) for x, low, high in sides])
        # A single place at the row's own position doesn't count, so it sets no bound.
        bound = F.when((F.col("places") > 1) | (far > SLACK), far).otherwise(float("inf")) if elsewhere else far
        reached = inside.withColumn("near", near).where(F.col("near") <= F.col("bound") + SLACK)
        least = F.min(F.least("bound", bound)).over(Window.partitionBy("key"))
        reached = reached.withColumn("bound", least).where(F.col("near") <= F.col("bound") + SLACK)
        left = reached.select("key", "latitude", "longitude", *AXES, F.col("inner").alias("cell"), "bound")

    ends = known.withColumn("cell", _cell(LEVELS)).alias("b")
    a = left.alias("a")
    counts = F.lit(not elsewhere) | (F.col("a.latitude") != F.col("b.latitude")) | (F.col("a.longitude") != F.col("b.longitude"))
    distance = great_circle_km([F.col(f"a.{c}") for c in AXES], [F.col(f"b.{c}") for c in AXES])
    measured = a.join(ends, (F.col("a.cell") == F.col("b.cell")) & counts).select("key", F.struct(distance.alias("distance_km"), "nearest").alias("best"))
    best = measured.groupBy("key").agg(F.min("best").alias("best"))
    return rows.join(best.withColumnRenamed("key", key), key, "left").select(*(rows[c] for c in rows.columns), "best.nearest", "best.distance_km")
