"""Scoring and classification rules as native column expressions.

Each rule is an ordered ``when`` chain: the first matching branch wins, and a
test on a NULL input is not true, so it falls through to the next branch.
Activity scores are integer points (score = points / 100), which keeps ties
exact when the best places are picked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoflow.config import (
    ActivityRules,
    AlertRules,
    HistoryRules,
    PromotionRules,
    SeverityRules,
)
from meteoflow.functions.numeric import between, clamp


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _points(test: Column, points: int) -> Column:
    return F.when(test, F.lit(points)).otherwise(F.lit(0))


def severity_colour(condition: Column | str = "condition_main", rules: SeverityRules = SeverityRules()) -> Column:
    """Map marker colour: red for severe weather, orange for overcast, else green (NULL included)."""
    c = _col(condition)
    return (
        F.when(c.isin(list(rules.red)), F.lit("red"))
        .when(c.isin(list(rules.orange)), F.lit("orange"))
        .otherwise(F.lit("green"))
    )


def outdoor_points(
    city: Column | str = "city",
    temperature: Column | str = "temperature",
    humidity: Column | str = "humidity",
    wind_speed: Column | str = "wind_speed",
    condition: Column | str = "condition_main",
    rules: ActivityRules = ActivityRules(),
) -> Column:
    """Outdoor exploration points 0-100; vetoed to 0 by bad weather or an excluded place."""
    c = _col(condition)
    total = (
        _points(between(_col(temperature), rules.outdoor_temp), rules.outdoor_temp_points)
        + _points(_col(humidity) < rules.outdoor_humidity_below, rules.outdoor_humidity_points)
        + _points(_col(wind_speed) <= rules.outdoor_wind_at_most, rules.outdoor_wind_points)
        + _points(c.isin(list(rules.outdoor_sky)), rules.outdoor_sky_points)
    )
    veto = _col(city).isin(list(rules.outdoor_excluded)) | c.isin(list(rules.severe_conditions))
    return F.when(veto, F.lit(0)).otherwise(total).cast("int")


def leisure_points(
    temperature: Column | str = "temperature",
    visibility: Column | str = "visibility",
    condition: Column | str = "condition_main",
    rules: ActivityRules = ActivityRules(),
) -> Column:
    """City leisure points 0-100; no veto or cap."""
    total = (
        _points(between(_col(temperature), rules.leisure_temp), rules.leisure_temp_points)
        + _points(_col(visibility) > rules.leisure_visibility_above, rules.leisure_visibility_points)
        + _points(_col(condition).isin(list(rules.leisure_sky)), rules.leisure_sky_points)
    )
    return total.cast("int")


def beach_points(
    city: Column | str = "city",
    temperature: Column | str = "temperature",
    wind_speed: Column | str = "wind_speed",
    condition: Column | str = "condition_main",
    rules: ActivityRules = ActivityRules(),
) -> Column:
    """Beach relaxation points 0-100 for beach places, NULL elsewhere; capped when wet."""
    c = _col(condition)
    total = (
        _points(between(_col(temperature), rules.beach_temp), rules.beach_temp_points)
        + _points(_col(wind_speed) < rules.beach_wind_below, rules.beach_wind_points)
        + _points(c.isin(list(rules.beach_sky)), rules.beach_sky_points)
    )
    capped = F.when(
        c.isin(list(rules.beach_wet_conditions)), F.least(total, F.lit(rules.beach_wet_cap))
    ).otherwise(total)
    return F.when(_col(city).isin(list(rules.beach_cities)), capped).cast("int")


def discomfort_flag(
    temperature: Column | str = "temperature",
    humidity: Column | str = "humidity",
    condition: Column | str = "condition_main",
    rules: AlertRules = AlertRules(),
) -> Column:
    """One of Severe Weather, Hot, Cold, Humid or Comfortable.

    Severe weather is told apart on its own, so that a query for it alone needs no temperature or humidity.
    """
    t, h = _col(temperature), _col(humidity)
    comfort = (
        F.when(t > rules.hot_above, F.lit("Hot"))
        .when(t < rules.cold_below, F.lit("Cold"))
        .when((t >= rules.cold_below) & (t <= rules.hot_above) & (h > rules.humid_above), F.lit("Humid"))
        .otherwise(F.lit("Comfortable"))
    )
    return F.when(_col(condition).isin(list(rules.severe_conditions)), F.lit("Severe Weather")).otherwise(comfort)


def travel_score(
    temperature: Column | str = "temperature",
    condition: Column | str = "condition_main",
    rules: HistoryRules = HistoryRules(),
) -> Column:
    """Additive 1-5 score: temperature band (3/2/1) plus sky (Clear 2, Clouds 1)."""
    t, c = _col(temperature), _col(condition)
    band = (
        F.when(between(t, rules.ideal_temp), F.lit(3))
        .when(between(t, rules.fair_temp), F.lit(2))
        .otherwise(F.lit(1))
    )
    sky = F.when(c == "Clear", F.lit(2)).when(c == "Clouds", F.lit(1)).otherwise(F.lit(0))
    return (band + sky).cast("int")


def suitability_tier(
    temperature: Column | str = "temperature",
    condition: Column | str = "condition_main",
    rules: HistoryRules = HistoryRules(),
) -> Column:
    """Tourism suitability tier 0-3, the rule behind the hourly heatmap."""
    t, c = _col(temperature), _col(condition)
    return (
        F.when(between(t, rules.ideal_temp) & (c == "Clear"), F.lit(3))
        .when(between(t, rules.fair_temp) & c.isin("Clear", "Clouds"), F.lit(2))
        .when(c.isin("Rain", "Thunderstorm"), F.lit(0))
        .otherwise(F.lit(1))
        .cast("int")
    )


def predictability_score(
    temp_volatility: Column | str = "temp_volatility",
    humidity_volatility: Column | str = "humidity_volatility",
    wind_volatility: Column | str = "wind_volatility",
    rules: HistoryRules = HistoryRules(),
) -> Column:
    """``100 - weighted volatility`` clipped to 0-100; NULL when any volatility is NULL."""
    raw = F.lit(100.0) - (
        F.lit(rules.temp_weight) * _col(temp_volatility)
        + F.lit(rules.humidity_weight) * _col(humidity_volatility)
        + F.lit(rules.wind_weight) * _col(wind_volatility)
    )
    return clamp(raw, 0.0, 100.0)


def predictability_band(score: Column | str = "predictability_score", rules: HistoryRules = HistoryRules()) -> Column:
    """darkgreen above 70, orange above 50, else red (NULL included)."""
    s = _col(score)
    return (
        F.when(s > rules.band_green_above, F.lit("darkgreen"))
        .when(s > rules.band_orange_above, F.lit("orange"))
        .otherwise(F.lit("red"))
    )


def promotion_strategy(
    avg_temp: Column | str = "avg_temp",
    avg_humidity: Column | str = "avg_humidity",
    clear_ratio: Column | str = "clear_weather_ratio",
    rules: PromotionRules = PromotionRules(),
) -> Column:
    """Promotion strategy text from rounded climate figures."""
    t, h, r = _col(avg_temp), _col(avg_humidity), _col(clear_ratio)
    summer, winter, humid, outdoor, flexible = rules.texts
    return (
        F.when((t > rules.summer_temp_above) & (r > rules.summer_clear_above), F.lit(summer))
        .when(t < rules.winter_temp_below, F.lit(winter))
        .when(h > rules.humid_above, F.lit(humid))
        .when(r > rules.outdoor_clear_above, F.lit(outdoor))
        .otherwise(F.lit(flexible))
    )
