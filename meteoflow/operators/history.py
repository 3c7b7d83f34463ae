"""Historical observations: typing, cleaning and the climate reports built on them.

The export stores every field as text. Cleaning types numbers and times
(missing-value tokens become NULL), adds the hour and the additive travel
score, removes exact duplicates and drops incomplete rows. Every report
aggregates the cleaned table per place; where a report needs an all-place
figure (a minimum, mean or median across places) that figure is one row,
attached with a broadcast of a one-row table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteoflow.config import AlertRules, HistoryRules, PromotionRules
from meteoflow.functions import rules as R
from meteoflow.functions.numeric import round_half_even, text_to_double
from meteoflow.functions.text import number_text, strategy_label, text_or_empty
from meteoflow.functions.time import hour_of_day, parse_time, weekday_monday0
from meteoflow.operators.positions import with_position
from meteoflow.schema import HISTORY_LABEL_COLUMNS, HISTORY_NUMBER_COLUMNS

TYPED_COLUMNS = (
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
    "event_time",
)


def coerce_types(raw: DataFrame, rules: HistoryRules = HistoryRules()) -> DataFrame:
    """Type the text fields: numbers to doubles, the time to a timestamp.

    In number and time fields the missing tokens (empty, NA, N/A, null, NaN)
    become NULL; in text fields only empty text is missing, so the country
    code ``NA`` is kept. Equal numbers written differently become equal doubles.
    """
    tokens = list(rules.missing_tokens)
    t = F.col("timestamp_readable")
    typed = {c: text_to_double(F.col(c), tokens).alias(c) for c in HISTORY_NUMBER_COLUMNS}
    for c in HISTORY_LABEL_COLUMNS:
        typed[c] = F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
    typed["event_time"] = (
        F.when(t.isNull() | t.isin(tokens), F.lit(None).cast("timestamp"))
        .otherwise(parse_time(t, rules.time_format))
        .alias("event_time")
    )
    return raw.select(*[typed[c] for c in TYPED_COLUMNS])


def drop_duplicate_rows(typed: DataFrame) -> DataFrame:
    """One row per distinct typed row (NULL equal to NULL).

    Distinct is an aggregation on all columns: each task drops its own
    repeats before the shuffle, so even a line repeated a great many times
    moves only once per task.
    """
    return typed.distinct()


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Keep only rows where every column is present."""
    return typed.na.drop(how="any")


def with_hour_and_travel_score(typed: DataFrame, rules: HistoryRules = HistoryRules()) -> DataFrame:
    return typed.withColumn("hour", hour_of_day(F.unix_seconds(F.col("event_time")))).withColumn(
        "travel_score", R.travel_score(rules=rules)
    )


def clean_history(raw: DataFrame, rules: HistoryRules = HistoryRules()) -> DataFrame:
    """Typed, complete, deduplicated observations with ``hour`` and ``travel_score``.

    Incomplete rows are dropped before the distinct so that they never reach
    the shuffle; the result is the same as deduplicating first.
    """
    typed = drop_incomplete(coerce_types(raw, rules))
    return with_hour_and_travel_score(drop_duplicate_rows(typed), rules)


def travel_scores(clean: DataFrame) -> DataFrame:
    return clean.select("city", "event_time", "temperature", "condition_main", "travel_score")


def suitability_tiers(clean: DataFrame, rules: HistoryRules = HistoryRules()) -> DataFrame:
    """Tourism suitability tier 0-3 per observation (kept apart from the travel score)."""
    return clean.select(
        "city", "event_time", "hour", "temperature", "condition_main", R.suitability_tier(rules=rules).alias("tier")
    )


def hourly_suitability(clean: DataFrame, rules: HistoryRules = HistoryRules()) -> DataFrame:
    """Mean tier per (hour, place) across all days, not rounded."""
    return (
        suitability_tiers(clean, rules)
        .groupBy("hour", "city")
        .agg(F.avg("tier").alias("avg_travel_score"))
    )


def climate_rollup(clean: DataFrame, rules: HistoryRules = HistoryRules()) -> DataFrame:
    """Climate and travel suitability of all places, of countries and of cities, over all times, by month and by hour.

    The columns of a level that takes all together are NULL. Observations are read once: sums per
    city, month and hour are what all nine pairs of levels add up, so means are over observations.
    """
    finest = clean.groupBy("country", "city", F.month("event_time").alias("month"), "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("temperature").alias("temperature"),
        F.sum("humidity").alias("humidity"),
        F.count_if(F.col("condition_main") == "Clear").alias("clear"),
        F.sum(R.suitability_tier(rules=rules)).alias("tier"),
    )
    levels = [[*place, *time] for place in ([], ["country"], ["country", "city"]) for time in ([], ["month"], ["hour"])]
    keys = ["country", "city", "month", "hour"]
    n = F.sum("n")
    return finest.groupingSets([[F.col(c) for c in level] for level in levels], *keys).agg(
        n.alias("observations"),
        (F.sum("temperature") / n).alias("avg_temp"),
        (F.sum("humidity") / n).alias("avg_humidity"),
        (F.sum("clear") / n).alias("clear_ratio"),
        (F.sum("tier") / n).alias("avg_travel_score"),
    )


def alert_threshold_sweep(
    clean: DataFrame,
    hot_above: Sequence[int] = range(26, 35),
    cold_below: Sequence[int] = range(10, 21),
    humid_above: Sequence[int] = range(60, 91, 5),
    rules: AlertRules = AlertRules(),
) -> DataFrame:
    """How many observations would carry each discomfort flag, for every combination of limits.

    Observations are read once: all that lie between the same limits are counted together, and only these
    counts, at most one per combination and step, are compared with the combinations.
    """
    limits = {"hot": sorted(set(hot_above)), "cold": sorted(set(cold_below)), "humid": sorted(set(humid_above))}

    def above(value: str, steps: list[int]) -> Column:
        return sum(((F.col(value) > step).cast("int") for step in steps), F.lit(0))

    def below(value: str, steps: list[int]) -> Column:
        return sum(((F.col(value) < step).cast("int") for step in steps), F.lit(0))

    counted = clean.groupBy(
        F.col("condition_main").isin(list(rules.severe_conditions)).alias("is_severe"),
        above("temperature", limits["hot"]).alias("hot_passed"),
        below("temperature", limits["cold"]).alias("cold_passed"),
        above("humidity", limits["humid"]).alias("humid_passed"),
    ).agg(F.count(F.lit(1)).alias("n"))
    combined = clean.sparkSession.range(1)
    for name, steps in limits.items():
        combined = combined.select("*", F.posexplode(F.array(*[F.lit(s).cast("int") for s in steps])).alias(f"{name}_rank", f"{name}_limit"))

    flag = (
        F.when(F.col("is_severe"), "severe")
        .when(F.col("hot_passed") > F.col("hot_rank"), "hot")
        .when(F.col("cold_passed") >= len(limits["cold"]) - F.col("cold_rank"), "cold")
        .when(F.col("humid_passed") > F.col("humid_rank"), "humid")
        .when(F.col("n").isNotNull(), "comfortable")
    )
    # Both sides are bounded by the number of limits. Without observations every combination still has its row.
    both = combined.join(F.broadcast(counted), F.lit(True), "left").withColumn("flag", flag)
    flags = ("severe", "hot", "cold", "humid", "comfortable")
    return both.groupBy(F.col("hot_limit").alias("hot_above"), F.col("cold_limit").alias("cold_below"), F.col("humid_limit").alias("humid_above")).agg(
        *[F.coalesce(F.sum(F.when(F.col("flag") == f, F.col("n"))), F.lit(0)).alias(f) for f in flags]
    )


def best_travel_hours(hourly: DataFrame) -> DataFrame:
    """Per place, every hour of day tied at its best mean suitability tier.

    A place has at most 24 hourly rows, so the best is taken with a window per
    place; comparing within one computation keeps ties exact (a join back on a
    recomputed double mean could miss them).
    """
    best = F.max("avg_travel_score").over(Window.partitionBy("city"))
    return (
        hourly.withColumn("_best", best)
        .where(F.col("avg_travel_score") == F.col("_best"))
        .select("city", "hour", "avg_travel_score")
    )


def column_labels(cities: Sequence[str], taken: Sequence[str] = ("hour",)) -> list[str]:
    """One column name per place: its name, numbered if an earlier one differs only in case.

    Column names ignore case, so ``Bali`` and ``bali`` become ``Bali`` and ``bali (2)``.
    """
    used, labels = {t.lower() for t in taken}, []
    for city in cities:
        label, number = city, 2
        while label.lower() in used:
            label, number = f"{city} ({number})", number + 1
        used.add(label.lower())
        labels.append(label)
    return labels


def suitability_matrix(hourly: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Pivot hourly suitability to one row per hour and one column per place (see ``column_labels``).

    The place list is required: the output grows one column per place, so
    the caller decides which places to lay side by side. Unobserved cells are NULL.
    """
    wide = hourly.groupBy("hour").pivot("city", list(cities)).agg(F.first("avg_travel_score"))
    return wide.orderBy("hour").toDF("hour", *column_labels(cities))


def rounded_mean(c: str, digits: int) -> Column:
    """Aggregate: the mean of ``c`` rounded half-even to ``digits`` decimals, computed exactly.

    Values (decimal text in the export) are summed as decimals, so the sum does
    not depend on the order rows are added in, and a mean lying exactly on a
    rounding midpoint rounds to even on every run and partitioning. Exact for
    inputs with up to twelve decimals.
    """
    total = F.sum(F.col(c).cast("decimal(28,12)"))
    n = F.count(c).cast("decimal(20,0)")
    return F.bround(total / n, digits).cast("double")


def _means(clean: DataFrame, digits: int) -> list[Column]:
    return [
        rounded_mean("temperature", digits).alias("avg_temp"),
        rounded_mean("humidity", digits).alias("avg_humidity"),
        rounded_mean("wind_speed", digits).alias("avg_wind"),
        rounded_mean("visibility", digits).alias("avg_visibility"),
    ]


def with_global_stats(per_place: DataFrame, **stats: Column) -> DataFrame:
    """Attach all-place figures (aggregate expressions, by name) to every row.

    The figures form a one-row table, broadcast to the rows, so no place's
    rows are gathered in one task to compute them.
    """
    return per_place.crossJoin(F.broadcast(per_place.agg(*[c.alias(n) for n, c in stats.items()])))


def city_profile(clean: DataFrame) -> DataFrame:
    """Per-place mean temperature, humidity, wind and visibility, 1 decimal."""
    return clean.groupBy("city").agg(*_means(clean, 1))


def radar_scores(profile: DataFrame) -> DataFrame:
    """Scores 0-100 of each place relative to all places, from the rounded means.

    Not clipped: humidity under 20 scores above 100. Division by a zero
    range or maximum gives NULL.
    """
    joined = with_global_stats(
        profile,
        _tmin=F.min("avg_temp"),
        _tmax=F.max("avg_temp"),
        _wmax=F.max("avg_wind"),
        _vmax=F.max("avg_visibility"),
    )
    return joined.select(
        "city",
        "avg_temp",
        "avg_humidity",
        "avg_wind",
        "avg_visibility",
        (F.try_divide(F.col("avg_temp") - F.col("_tmin"), F.col("_tmax") - F.col("_tmin")) * 100).alias(
            "temp_score"
        ),
        (F.lit(100.0) - (F.col("avg_humidity") - 20) / 80 * 100).alias("humidity_score"),
        (F.lit(100.0) - F.try_divide(F.col("avg_wind"), F.col("_wmax")) * 100).alias("wind_score"),
        (F.try_divide(F.col("avg_visibility"), F.col("_vmax")) * 100).alias("visibility_score"),
    )


def temperature_trends(clean: DataFrame) -> DataFrame:
    """Cleaned observations in time order, with UTC hour of day and weekday (Monday 0)."""
    epoch = F.unix_seconds(F.col("event_time"))
    rows = clean.select(
        "city",
        "event_time",
        "temperature",
        "humidity",
        hour_of_day(epoch).alias("hour_of_day"),
        weekday_monday0(epoch).alias("day_of_week"),
    )
    ordered = with_position(rows, [F.col("event_time"), F.col("city"), F.col("temperature"), F.col("humidity")])
    return ordered.select("position", "city", "event_time", "temperature", "humidity", "hour_of_day", "day_of_week")


def city_volatility(clean: DataFrame) -> DataFrame:
    """Per-place means and sample standard deviations, 2 decimals, with row counts.

    A one-row place has NULL volatility.
    """
    def r(c: Column) -> Column:
        return round_half_even(c, 2)

    return clean.groupBy("city").agg(
        rounded_mean("temperature", 2).alias("avg_temp"),
        r(F.stddev_samp("temperature")).alias("temp_volatility"),
        rounded_mean("humidity", 2).alias("avg_humidity"),
        r(F.stddev_samp("humidity")).alias("humidity_volatility"),
        rounded_mean("wind_speed", 2).alias("avg_wind"),
        r(F.stddev_samp("wind_speed")).alias("wind_volatility"),
        F.count(F.lit(1)).alias("data_points"),
    )


def _risk(value: str, threshold: str) -> Column:
    v = F.col(value)
    return F.when(v.isNull(), F.lit(None).cast("string")).when(v > F.col(threshold), "high").otherwise("low")


def _exact(c: str) -> Column:
    """A 2-decimal rounded figure as an exact decimal, so sums and comparisons have no rounding error."""
    return F.col(c).cast("decimal(20,2)")


def volatility_context(volatility: DataFrame) -> dict[str, Column]:
    """All-place figures: wind volatility sum and count, and the exact median volatilities.

    Comparing a place with the mean as ``v * n > sum`` in decimals keeps the
    test exact when a place sits right on the mean.
    """
    return dict(
        _wind_sum=F.sum(_exact("wind_volatility")),
        _wind_n=F.count("wind_volatility"),
        _temp_median=F.median("temp_volatility"),
        _humidity_median=F.median("humidity_volatility"),
    )


def risk_assessment(volatility: DataFrame, rules: HistoryRules = HistoryRules()) -> DataFrame:
    """Volatility with wind risk, risk quadrant and predictability, in one pass over the places."""
    score = R.predictability_score(rules=rules)
    return (
        with_global_stats(volatility, **volatility_context(volatility))
        .withColumn(
            "wind_risk",
            F.when(_exact("wind_volatility") * F.col("_wind_n") > F.col("_wind_sum"), "red").otherwise("green"),
        )
        .withColumn("temp_risk", _risk("temp_volatility", "_temp_median"))
        .withColumn("humidity_risk", _risk("humidity_volatility", "_humidity_median"))
        .withColumn("predictability_score", score)
        .withColumn("band", R.predictability_band(rules=rules))
        .drop("_wind_sum", "_wind_n", "_temp_median", "_humidity_median")
    )


def wind_risk(volatility: DataFrame) -> DataFrame:
    return risk_assessment(volatility).select("city", "wind_volatility", "wind_risk")


def risk_quadrants(volatility: DataFrame) -> DataFrame:
    return risk_assessment(volatility).select(
        "city", "temp_volatility", "humidity_volatility", "temp_risk", "humidity_risk"
    )


def predictability(volatility: DataFrame, rules: HistoryRules = HistoryRules()) -> DataFrame:
    return risk_assessment(volatility, rules).select("city", "predictability_score", "band")


def clear_ratio_column() -> Column:
    return round_half_even(F.count_if(F.col("condition_main") == "Clear") / F.count(F.lit(1)), 2)


def clear_weather_ratio(clean: DataFrame) -> DataFrame:
    """Share of each place's observations with a clear sky, 2 decimals."""
    return clean.groupBy("city").agg(clear_ratio_column().alias("clear_weather_ratio"))


def attach_clear_ratio(summary: DataFrame, ratios: DataFrame) -> DataFrame:
    """Look up each place's clear-sky ratio (a per-place table) for a per-place summary."""
    return summary.join(ratios, "city", "left")


def marketing_summary(clean: DataFrame) -> DataFrame:
    """Per-place mean temperature and humidity (1 decimal) and observation count."""
    return clean.groupBy("city").agg(
        rounded_mean("temperature", 1).alias("avg_temp"),
        rounded_mean("humidity", 1).alias("avg_humidity"),
        F.count(F.lit(1)).alias("total_observations"),
    )


def marketing_opportunity(clean: DataFrame, rules: PromotionRules = PromotionRules()) -> DataFrame:
    """Climate summary, clear-sky ratio and promotion strategy per place.

    The summary and the ratio come from one aggregation of the same rows, so
    the lookup join of ``attach_clear_ratio`` is not needed here.
    """
    summary = clean.groupBy("city").agg(
        rounded_mean("temperature", 1).alias("avg_temp"),
        rounded_mean("humidity", 1).alias("avg_humidity"),
        F.count(F.lit(1)).alias("total_observations"),
        clear_ratio_column().alias("clear_weather_ratio"),
    )
    return summary.withColumn("promotion_strategy", R.promotion_strategy(rules=rules)).withColumn(
        "strategy_label", strategy_label()
    )


EXPORT_COLUMNS = (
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


def history_export_rows(readings: DataFrame) -> DataFrame:
    """Observation rows as CSV text lines: numbers in shortest round-trip form, NULL as empty."""
    return readings.where(F.col("city").isNotNull() & F.col("timestamp").isNotNull()).select(
        *[(number_text if c in HISTORY_NUMBER_COLUMNS else text_or_empty)(F.col(c)).alias(c) for c in EXPORT_COLUMNS]
    )
