"""Which polled place a city name means, whatever its spelling."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.operators.nearest import is_position, with_nearest


def with_common_spelling(names: DataFrame, name: str) -> DataFrame:
    """Columns ``name`` and ``spelling``: composed Unicode, in lower case, without white space at the ends.

    Spark has no function for Unicode forms, so distinct names pass through Python once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = [unicodedata.normalize("NFC", unicodedata.normalize("NFC", n).lower()).strip() for n in batch.column(0).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(spelled, pa.string())], ["name", "spelling"])

    return names.select(F.col(name).alias("name")).where("name IS NOT NULL").distinct().mapInArrow(run, "name string, spelling string")


def place_name_map(places: DataFrame, readings: DataFrame, history: DataFrame, within_km: float = 25.0) -> DataFrame:
    """One row per city name in live and historical data, with the polled place it means.

    A place matches by name if it is spelled alike, the least id of several. Otherwise the nearest
    place within ``within_km`` of the newest position of all names spelled alike matches. Columns
    are NULL for a name without a match. Empty names are left out.
    """
    latitude, longitude = F.col("latitude"), F.col("longitude")
    newest = F.max(F.when(is_position(latitude, longitude) & F.col("timestamp").isNotNull(), F.struct("timestamp", "seq", "latitude", "longitude")))
    live = readings.where("city != ''").groupBy("city").agg(newest.alias("last"))
    cities = live.unionByName(history.where("city != ''").select("city").distinct(), allowMissingColumns=True).groupBy("city").agg(F.max("last").alias("last"))
    spelled = cities.join(with_common_spelling(cities, "city"), F.col("city") == F.col("name")).select("city", "spelling", "last").checkpoint()

    ids = places.join(with_common_spelling(places, "query_name"), F.col("query_name") == F.col("name"))
    named = ids.groupBy("spelling").agg(F.min("place_id").alias("by_name"))
    groups = spelled.groupBy("spelling").agg(F.max("last").alias("last")).join(named, "spelling", "left")
    lost = groups.where("by_name IS NULL").select("spelling", "last.latitude", "last.longitude")
    near = with_nearest(lost, places.select("place_id", "latitude", "longitude"), "spelling", "place_id", elsewhere=False)
    found = groups.select("spelling", "by_name").join(near.where(F.col("distance_km") <= within_km).select("spelling", "nearest"), "spelling", "left")
    meant = found.select(
        "spelling",
        F.coalesce("by_name", "nearest").alias("place_id"),
        F.when(F.col("by_name").isNotNull(), "name").when(F.col("nearest").isNotNull(), "position").alias("matched_by"),
    )
    told = spelled.select("city", "spelling").join(meant, "spelling").join(places.select("place_id", "query_name"), "place_id", "left")
    return told.select("city", "place_id", "query_name", "matched_by")
