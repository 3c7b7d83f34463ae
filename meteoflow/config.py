"""Default rules, thresholds and place lists.

All values are parameters: pass another instance of a rules class to an
operator to change them. The defaults reproduce the original dashboards.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Conditions that veto or cap activity scores and make an alert severe.
SEVERE_CONDITIONS = ("Rain", "Thunderstorm", "Snow")

# Destinations treated as beach places by the beach relaxation score.
BEACH_CITIES = (
    "Rio de Janeiro",
    "San Francisco",
    "Barcelona",
    "Puerto Princesa",
    "Dubai",
    "Cape Town",
    "Sydney",
    "Bali",
    "Malé",
)

# Destinations excluded from outdoor exploration.
OUTDOOR_EXCLUDED_CITIES = ("Malé", "Bali")

# Text that the historical CSV uses for a missing number or time.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN")


@dataclass(frozen=True)
class WindowSpec:
    """Sizes of the live windows, in minutes.

    The map shows the newest reading per place in a tumbling window that
    includes both ends; the scoring summary uses a trailing sliding window
    that excludes its end.
    """

    snapshot_minutes: int = 15
    summary_minutes: int = 30
    summary_step_minutes: int = 5
    watermark_minutes: int = 10


@dataclass(frozen=True)
class ActivityRules:
    """Points for the outdoor, leisure and beach activity scores."""

    beach_cities: tuple[str, ...] = BEACH_CITIES
    outdoor_excluded: tuple[str, ...] = OUTDOOR_EXCLUDED_CITIES
    severe_conditions: tuple[str, ...] = SEVERE_CONDITIONS
    # Outdoor exploration.
    outdoor_temp: tuple[float, float] = (17.0, 24.0)
    outdoor_temp_points: int = 50
    outdoor_humidity_below: float = 60.0
    outdoor_humidity_points: int = 10
    outdoor_wind_at_most: float = 5.0
    outdoor_wind_points: int = 15
    outdoor_sky: tuple[str, ...] = ("Clear", "Clouds")
    outdoor_sky_points: int = 25
    # City leisure.
    leisure_temp: tuple[float, float] = (18.0, 28.0)
    leisure_temp_points: int = 40
    leisure_visibility_above: float = 8000.0
    leisure_visibility_points: int = 30
    leisure_sky: tuple[str, ...] = ("Clear", "Clouds")
    leisure_sky_points: int = 30
    # Beach relaxation.
    beach_temp: tuple[float, float] = (27.0, 32.0)
    beach_temp_points: int = 50
    beach_wind_below: float = 4.5
    beach_wind_points: int = 20
    beach_sky: tuple[str, ...] = ("Clear",)
    beach_sky_points: int = 30
    beach_wet_conditions: tuple[str, ...] = ("Rain", "Thunderstorm")
    beach_wet_cap: int = 20


@dataclass(frozen=True)
class AlertRules:
    """Discomfort classification: first matching label wins."""

    severe_conditions: tuple[str, ...] = SEVERE_CONDITIONS
    hot_above: float = 28.0
    cold_below: float = 18.0
    humid_above: float = 75.0
    listed_flags: tuple[str, ...] = ("Hot", "Cold", "Humid")


@dataclass(frozen=True)
class SeverityRules:
    """Marker colour of the live map."""

    red: tuple[str, ...] = SEVERE_CONDITIONS
    orange: tuple[str, ...] = ("Clouds", "Mist")


@dataclass(frozen=True)
class HistoryRules:
    """Cleaning and scoring of the historical observations."""

    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    time_format: str = "yyyy-MM-dd HH:mm:ss"
    # Additive travel score: temperature band plus sky condition.
    ideal_temp: tuple[float, float] = (15.0, 25.0)
    fair_temp: tuple[float, float] = (10.0, 30.0)
    # Predictability weights and bands.
    temp_weight: float = 10.0
    humidity_weight: float = 0.5
    wind_weight: float = 5.0
    band_green_above: float = 70.0
    band_orange_above: float = 50.0


@dataclass(frozen=True)
class PromotionRules:
    """Weather-driven promotion strategy; first matching row wins."""

    summer_temp_above: float = 28.0
    summer_clear_above: float = 0.6
    winter_temp_below: float = 15.0
    humid_above: float = 80.0
    outdoor_clear_above: float = 0.7
    # Strategy texts, in rule order: summer, winter, humid, outdoor, flexible.
    texts: tuple[str, ...] = field(
        default=(
            "Summer Promotions: Cooling products, beach gear, ice cream",
            "Winter Promotions: Warm clothing, hot beverages, indoor activities",
            "Humid Weather Promotions: Dehumidifiers, light clothing, refreshing drinks",
            "Outdoor Promotions: Hiking gear, sunglasses, outdoor tours",
            "Flexible Promotions: All-weather gear, indoor/outdoor options",
        )
    )
