"""Build small observation tables for tests."""

from __future__ import annotations

import calendar
import datetime as dt

from meteoflow.schema import READINGS_SCHEMA


def epoch(text: str) -> int:
    return calendar.timegm(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").timetuple())


def reading(seq, city, when, temperature=20.0, humidity=50, wind_speed=1.0, condition="Clear", **extra):
    """One observation row; ``when`` is UTC text or Unix seconds or None."""
    ts = epoch(when) if isinstance(when, str) else when
    readable = None if ts is None else dt.datetime.fromtimestamp(ts, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    row = dict(
        city=city,
        latitude=extra.get("latitude", 1.0),
        longitude=extra.get("longitude", 2.0),
        temperature=temperature,
        feels_like=extra.get("feels_like", temperature),
        humidity=humidity,
        wind_speed=wind_speed,
        visibility=extra.get("visibility", 10000),
        condition_main=condition,
        condition_desc=extra.get("condition_desc", None if condition is None else condition.lower()),
        country=extra.get("country", "XX"),
        cloudiness=extra.get("cloudiness", 10),
        timestamp=ts,
        timestamp_readable=readable,
        seq=seq,
    )
    return tuple(row[f.name] for f in READINGS_SCHEMA.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, READINGS_SCHEMA)
