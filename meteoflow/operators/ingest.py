"""From API responses to topic records, and from topic records to observations.

The payload is parsed with a fixed schema (``from_json``) in permissive mode:
a value that does not fit its field nulls only that field, text that is not
JSON nulls every field, and such records are kept so that nothing is lost
silently. All of it is per-row native code; no Python runs on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.payload import is_json, parse_json, primary_condition, text_value
from meteoflow.functions.time import event_time, readable_time
from meteoflow.schema import OBSERVATION_COLUMNS, PAYLOAD_SCHEMA


def usable_body(body: Column | str = "body") -> Column:
    """True when the text is a JSON object with at least one field."""
    b = F.col(body) if isinstance(body, str) else body
    return is_json(b) & F.coalesce(F.size(F.json_object_keys(b)) > 0, F.lit(False))


def accept_responses(responses: DataFrame) -> DataFrame:
    """Keep status-200 responses whose body is a non-empty JSON object.

    Other statuses, NULL or empty bodies, ``{}``, JSON that is not an object and
    text that is not JSON are dropped. Repeated requests are all kept.
    """
    return responses.where((F.col("status") == 200) & usable_body("body")).select(
        "response_id", "place_id", "requested_city", "requested_at", "body"
    )


def to_records(accepted: DataFrame) -> DataFrame:
    """Turn accepted weather documents into topic records.

    ``value`` is the document as UTF-8 JSON bytes; ``key`` is the UTF-8 of the
    document's top-level ``name`` when that is text (the returned place name),
    so a keyed topic keeps each place's readings in one partition.
    """
    key = text_value(F.from_json(F.col("body"), "name variant")["name"])
    return accepted.select(
        "response_id",
        F.encode(key, "UTF-8").alias("key"),
        F.encode(F.col("body"), "UTF-8").alias("value"),
    )


def parse_payload(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode ``value`` bytes as UTF-8 and parse them with the fixed payload schema.

    Adds a ``payload`` struct column; other columns are kept.
    """
    return messages.withColumn("payload", parse_json(F.col(value_col).cast("string"), PAYLOAD_SCHEMA))


def observation_columns(payload: Column | str = "payload") -> list[Column]:
    """The 14 observation columns projected from a parsed payload."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return [
        p["name"].alias("city"),
        p["coord"]["lat"].alias("latitude"),
        p["coord"]["lon"].alias("longitude"),
        p["main"]["temp"].alias("temperature"),
        p["main"]["feels_like"].alias("feels_like"),
        p["main"]["humidity"].alias("humidity"),
        p["wind"]["speed"].alias("wind_speed"),
        p["visibility"].alias("visibility"),
        primary_condition(p["weather"], "main").alias("condition_main"),
        primary_condition(p["weather"], "description").alias("condition_desc"),
        p["sys"]["country"].alias("country"),
        p["clouds"]["all"].alias("cloudiness"),
        p["dt"].alias("timestamp"),
        readable_time(p["dt"]).alias("timestamp_readable"),
    ]


def flatten_payload(parsed: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Project the observation columns plus ``event_time``; ``keep`` carries record ids through."""
    return parsed.select(
        *[F.col(k) for k in keep],
        *observation_columns("payload"),
        event_time(F.col("payload")["dt"]).alias("event_time"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Topic records to observation rows, one per record, re-sent copies included."""
    return flatten_payload(parse_payload(messages))


OBSERVATION_OUTPUT = ("partition", "offset", *OBSERVATION_COLUMNS, "event_time")


def validation_report(messages: DataFrame, future_tolerance_seconds: int = 86400) -> DataFrame:
    """Daily data-quality counts of topic records, by UTC date of the broker timestamp.

    Counts malformed JSON, missing place names, missing or extra weather
    conditions, missing measures, readings dated in the future and re-sent
    copies (byte-equal values seen earlier; the first copy is not counted).

    Re-sent copies are counted with two aggregations rather than a window over
    each value, so a value repeated millions of times is reduced map-side
    instead of landing whole in one task. Values are compared by their SHA-256,
    so their text is never shuffled.
    """
    text = F.col("value").cast("string")
    recs = messages.select(
        F.sha2("value", 256).alias("value"),
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        F.to_date(F.col("timestamp")).alias("record_date"),
        is_json(text).alias("valid"),
        parse_json(text, PAYLOAD_SCHEMA).alias("p"),
    )
    weather_n = F.coalesce(F.size(F.col("p")["weather"]), F.lit(0))
    measures = [
        F.col("p")["main"]["temp"],
        F.col("p")["main"]["feels_like"],
        F.col("p")["main"]["humidity"],
        F.col("p")["wind"]["speed"],
        F.col("p")["visibility"],
    ]
    any_null = F.lit(False)
    for m in measures:
        any_null = any_null | m.isNull()
    valid = F.col("valid")
    future = (F.col("p")["dt"] - F.unix_seconds(F.col("broker_time"))) > future_tolerance_seconds
    daily = recs.groupBy("record_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~valid).alias("invalid_json"),
        F.count_if(valid & F.col("p")["name"].isNull()).alias("no_city"),
        F.count_if(valid & (weather_n == 0)).alias("no_condition"),
        F.count_if(weather_n >= 2).alias("extra_conditions"),
        F.count_if(valid & any_null).alias("null_measure"),
        F.count_if(F.coalesce(future, F.lit(False))).alias("future_time"),
    )
    # A record is a re-sent copy when its value was seen under an earlier
    # (broker time, partition, offset). Exact duplicates of the first record
    # share its key and are not counted. Counting happens in three
    # aggregations, each reduced map-side, so one value repeated a great many
    # times never lands whole in one task.
    order_key = F.struct("broker_time", "partition", "offset")
    per_key = recs.groupBy("value", "record_date", order_key.alias("k")).agg(F.count(F.lit(1)).alias("c"))
    per_value_day = per_key.groupBy("value", "record_date").agg(
        F.sum("c").alias("n"),
        F.min("k").alias("first_key"),
        F.min_by("c", "k").alias("first_count"),
    )
    first = per_value_day.groupBy("value").agg(
        F.min(F.struct("first_key", "record_date", "first_count")).alias("f")
    )
    resent = (
        per_value_day.join(first, "value")
        .select(
            "record_date",
            (
                F.col("n")
                - F.when(F.col("record_date") == F.col("f")["record_date"], F.col("f")["first_count"]).otherwise(0)
            ).alias("extra"),
        )
        .groupBy("record_date")
        .agg(F.sum("extra").cast("long").alias("resent"))
    )
    return daily.join(resent, "record_date", "left").select(
        "record_date",
        "records",
        "invalid_json",
        "no_city",
        "no_condition",
        "extra_conditions",
        "null_measure",
        "future_time",
        F.coalesce(F.col("resent"), F.lit(0).cast("long")).alias("resent"),
    )
