"""Text expressions: number rendering and the labels shown to users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(x: Column) -> Column:
    """Text as it is, NULL as empty text."""
    return F.coalesce(x, F.lit(""))


def number_text(x: Column) -> Column:
    """A number as text, NULL as empty text. Only for numeric columns: text is never read as a number.

    Doubles print in shortest round-trip form with at least one fractional
    digit (``22.0``, ``0.0005``); integers print plainly. Only magnitudes that
    no 38-digit decimal holds keep an exponent.
    """
    text = x.cast("string")
    small, large = (text.try_cast(f"decimal(38,{n})").cast("string") for n in (37, 17))
    plain = F.regexp_replace(F.when(text.contains("E-"), small).otherwise(large), r"(\.\d+?)0+$", "$1")
    exact = text.rlike(r"^-?[0-9.]+E-?[0-9]+$") & (plain.cast("double") == text.cast("double"))
    return F.coalesce(F.when(exact, plain), text, F.lit(""))


def percent_label(points: Column) -> Column:
    """Integer points as a percentage label, e.g. ``70%``."""
    return F.concat(points.cast("string"), F.lit("%"))


def observation_label(
    city: Column | str = "city",
    country: Column | str = "country",
    temperature: Column | str = "temperature",
    feels_like: Column | str = "feels_like",
    description: Column | str = "condition_desc",
    humidity: Column | str = "humidity",
    wind_speed: Column | str = "wind_speed",
    readable: Column | str = "timestamp_readable",
) -> Column:
    """Seven-line marker label of one observation, with units.

    Each missing value prints as empty text; a NULL field never blanks the
    whole label as plain ``concat`` would.
    """
    c = {
        k: (F.col(v) if isinstance(v, str) else v)
        for k, v in dict(
            city=city,
            country=country,
            temperature=temperature,
            feels_like=feels_like,
            description=description,
            humidity=humidity,
            wind_speed=wind_speed,
            readable=readable,
        ).items()
    }
    lines = [
        F.concat(text_or_empty(c["city"]), F.lit(", "), text_or_empty(c["country"])),
        F.concat(F.lit("Temp: "), number_text(c["temperature"]), F.lit("°C")),
        F.concat(F.lit("Feels Like: "), number_text(c["feels_like"]), F.lit("°C")),
        F.concat(F.lit("Weather: "), text_or_empty(c["description"])),
        F.concat(F.lit("Humidity: "), number_text(c["humidity"]), F.lit("%")),
        F.concat(F.lit("Wind: "), number_text(c["wind_speed"]), F.lit(" m/s")),
        F.concat(F.lit("Time: "), text_or_empty(c["readable"])),
    ]
    return F.concat_ws("\n", *lines)


def strategy_label(city: Column | str = "city", strategy: Column | str = "promotion_strategy") -> Column:
    """``<city>: <strategy>`` display line."""
    a = F.col(city) if isinstance(city, str) else city
    b = F.col(strategy) if isinstance(strategy, str) else strategy
    return F.concat(a, F.lit(": "), b)
