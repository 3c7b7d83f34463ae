"""Schemas of the weather payload, the message records and the observation table."""

from __future__ import annotations

from pyspark.sql import types as T

# The fields of one weather API document that the pipeline reads. Every field
# is nullable; undeclared fields in the JSON are ignored. ``dt`` is 64-bit so
# times after January 2038 survive.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("dt", T.LongType()),
        T.StructField("visibility", T.IntegerType()),
        T.StructField(
            "coord",
            T.StructType(
                [T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]
            ),
        ),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.DoubleType()),
                    T.StructField("feels_like", T.DoubleType()),
                    T.StructField("humidity", T.IntegerType()),
                ]
            ),
        ),
        T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType())])),
        T.StructField(
            "weather",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("main", T.StringType()),
                        T.StructField("description", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("sys", T.StructType([T.StructField("country", T.StringType())])),
        T.StructField("clouds", T.StructType([T.StructField("all", T.IntegerType())])),
    ]
)

# Records of the message topic, as the Kafka source presents them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

# Observation columns in table order, as the ingest job projects them.
OBSERVATION_COLUMNS = (
    "city",
    "latitude",
    "longitude",
    "temperature",
    "feels_like",
    "humidity",
    "wind_speed",
    "visibility",
    "condition_main",
    "condition_desc",
    "country",
    "cloudiness",
    "timestamp",
    "timestamp_readable",
)

# The landed observation table: the projected columns plus ``seq``, a unique
# arrival number (larger means landed later).
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("visibility", T.IntegerType()),
        T.StructField("condition_main", T.StringType()),
        T.StructField("condition_desc", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("cloudiness", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("timestamp_readable", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)
READINGS_COLUMNS = tuple(f.name for f in READINGS_SCHEMA.fields)

# Fields of the historical CSV export, all text.
HISTORY_TEXT_COLUMNS = (
    "city",
    "country",
    "temperature",
    "feels_like",
    "humidity",
    "wind_speed",
    "visibility",
    "cloudiness",
    "condition_main",
    "condition_desc",
    "timestamp_readable",
)
HISTORY_NUMBER_COLUMNS = (
    "temperature",
    "feels_like",
    "humidity",
    "wind_speed",
    "visibility",
    "cloudiness",
)
HISTORY_LABEL_COLUMNS = ("city", "country", "condition_main", "condition_desc")
HISTORY_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in HISTORY_TEXT_COLUMNS])
