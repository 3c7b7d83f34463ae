"""Short-range forecasts from the observation history.

Both forecasts are built from aggregates and equi-joins keyed by place and
time, so they scale with the number of places and the length of history
without gathering any place's series into one task.

Temperature: each place's hourly mean series is split into a diurnal profile
(mean anomaly per UTC hour of day, from the recent live series, falling back
to the cleaned history for hours the live series has not seen: history from
another season describes today's cycle worse than the last days do), a recent
level and a damped linear trend fitted by least squares over the last day,
computed in closed form from sums.

Severe weather: consecutive 30-minute windows of each place form a two-state
chain (severe / not severe). Per-place transition rates are shrunk toward the
all-place rates, then propagated one and two windows ahead from each place's
latest state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.config import SEVERE_CONDITIONS, WindowSpec
from meteoflow.functions.time import event_time, hour_of_day

HOUR = 3600


def hourly_series(readings: DataFrame, as_of: int | None = None) -> DataFrame:
    """Mean temperature per place and UTC hour (``hour_start`` in Unix seconds)."""
    rows = readings.where(
        F.col("city").isNotNull() & F.col("timestamp").isNotNull() & F.col("temperature").isNotNull()
    )
    if as_of is not None:
        rows = rows.where(F.col("timestamp") < as_of)
    return (
        rows.withColumn("hour_start", (F.floor(F.col("timestamp") / HOUR) * HOUR).cast("long"))
        .groupBy("city", "hour_start")
        .agg(F.avg("temperature").alias("temp"))
    )


def diurnal_profile(hourly: DataFrame, hour_col: str = "hour_start", value: str = "temp") -> DataFrame:
    """Per place and hour of day: mean anomaly from the place's overall mean."""
    with_hod = hourly.withColumn("hod", hour_of_day(F.col(hour_col)))
    per_hod = with_hod.groupBy("city", "hod").agg(F.avg(value).alias("_m"), F.count(F.lit(1)).alias("_n"))
    overall = per_hod.groupBy("city").agg((F.sum(F.col("_m") * F.col("_n")) / F.sum("_n")).alias("_mean"))
    return per_hod.join(overall, "city").select("city", "hod", (F.col("_m") - F.col("_mean")).alias("offset"))


def history_profile(clean_history: DataFrame) -> DataFrame:
    """Diurnal profile from cleaned history (``event_time``, ``temperature``)."""
    hourly = clean_history.select(
        "city",
        F.unix_seconds(F.col("event_time")).alias("hour_start"),
        F.col("temperature").alias("temp"),
    )
    return diurnal_profile(hourly)


def temperature_forecast(
    readings: DataFrame,
    clean_history: DataFrame | None = None,
    horizon_hours: int = 6,
    level_hours: int = 3,
    trend_hours: int = 24,
    damping: float = 0.8,
    as_of: int | None = None,
) -> DataFrame:
    """Hourly temperature forecasts for the next ``horizon_hours`` after the newest hour of all places.

    A place that has been quiet is carried on from its own last hour to the same hours as the others.

    ``as_of`` (Unix seconds) ignores readings at or after it, for held-out
    evaluation. The diurnal profile comes from the live series, with history
    filling hours of day the live series lacks.
    """
    hourly = hourly_series(readings, as_of)
    live_profile = diurnal_profile(hourly)
    if clean_history is not None:
        hist = history_profile(clean_history).withColumnRenamed("offset", "_hist")
        profile = (
            live_profile.join(hist, ["city", "hod"], "full")
            .select("city", "hod", F.coalesce(F.col("offset"), F.col("_hist")).alias("offset"))
        )
    else:
        profile = live_profile
    last = hourly.groupBy("city").agg(F.max("hour_start").alias("_last"))
    recent = (
        hourly.join(last, "city")
        .where(F.col("hour_start") > F.col("_last") - trend_hours * HOUR)
        .withColumn("hod", hour_of_day(F.col("hour_start")))
        .join(profile, ["city", "hod"], "left")
        .withColumn("_x", (F.col("hour_start") - F.col("_last")) / HOUR)
        .withColumn("_y", F.col("temp") - F.coalesce(F.col("offset"), F.lit(0.0)))
    )
    in_level = F.col("_x") > -level_hours
    fit = recent.groupBy("city", "_last").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg(F.when(in_level, F.col("_y"))).alias("level"),
        F.avg(F.when(in_level, F.col("_x"))).alias("_lx"),
        F.sum("_x").alias("_sx"),
        F.sum("_y").alias("_sy"),
        F.sum(F.col("_x") * F.col("_y")).alias("_sxy"),
        F.sum(F.col("_x") * F.col("_x")).alias("_sxx"),
    )
    denom = F.col("n_hours") * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = F.when(
        (F.col("n_hours") >= 3) & (denom != 0),
        (F.col("n_hours") * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / denom,
    ).otherwise(F.lit(0.0))
    fitted = fit.withColumn("trend_per_hour", slope).withColumn(
        # The level is the mean of the last hours, centred at their mean offset _lx;
        # carry it to the last hour with the trend.
        "level",
        F.col("level") - F.col("trend_per_hour") * F.col("_lx"),
    )
    newest = last.agg(F.max("_last").alias("_now"))
    steps = (
        fitted.crossJoin(F.broadcast(newest))
        .withColumn("horizon_hours", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))))
        .withColumn("_steps", (F.col("_now") - F.col("_last")) / HOUR + F.col("horizon_hours"))
    )
    # Damped trend: step k adds slope * (phi + phi^2 + ... + phi^k).
    phi = F.lit(damping)
    damp_sum = F.when(phi == 1, F.col("_steps")).otherwise(phi * (F.lit(1.0) - F.pow(phi, F.col("_steps"))) / (F.lit(1.0) - phi))
    at = F.col("_now") + F.col("horizon_hours") * HOUR
    out = (
        steps.withColumn("forecast_start", at)
        .withColumn("hod", hour_of_day(at))
        .join(profile, ["city", "hod"], "left")
        .withColumn("profile_offset", F.coalesce(F.col("offset"), F.lit(0.0)))
    )
    return out.select(
        "city",
        event_time("_now").alias("issued_for_hour"),
        event_time("forecast_start").alias("forecast_hour"),
        F.col("horizon_hours").cast("int").alias("horizon_hours"),
        (F.col("level") + F.col("trend_per_hour") * damp_sum + F.col("profile_offset")).alias("temperature_forecast"),
        "level",
        "trend_per_hour",
        "profile_offset",
        F.col("n_hours").cast("long").alias("n_hours"),
    )


def forecast_errors(forecasts: DataFrame, actual_hourly: DataFrame) -> DataFrame:
    """Absolute error of each forecast against the realised hourly mean (``hourly_series``)."""
    actual = actual_hourly.select("city", event_time("hour_start").alias("forecast_hour"), "temp")
    return forecasts.join(actual, ["city", "forecast_hour"]).withColumn(
        "abs_error", F.abs(F.col("temperature_forecast") - F.col("temp"))
    )


def forecast_backtest(
    readings: DataFrame,
    clean_history: DataFrame | None,
    cutoff: int,
    horizon_hours: int = 6,
) -> DataFrame:
    """Accuracy per horizon of forecasts issued at ``cutoff`` (Unix seconds, on the hour).

    Forecasts see only readings before the cutoff and are scored against the
    realised hourly means after it, beside the persistence forecast (the last
    hourly mean before the cutoff). ``skill`` is ``1 - mae / persistence_mae``.
    """
    forecasts = temperature_forecast(readings, clean_history, horizon_hours=horizon_hours, as_of=cutoff)
    actual = hourly_series(readings)
    before = hourly_series(readings, as_of=cutoff)
    last = before.groupBy("city").agg(F.max_by("temp", "hour_start").alias("_persist"))
    scored = forecast_errors(forecasts, actual).join(last, "city").withColumn(
        "_persist_error", F.abs(F.col("_persist") - F.col("temp"))
    )
    return (
        scored.groupBy("horizon_hours")
        .agg(
            F.count(F.lit(1)).alias("forecasts"),
            F.avg("abs_error").alias("mae"),
            F.avg("_persist_error").alias("persistence_mae"),
        )
        .withColumn("skill", F.lit(1.0) - F.try_divide(F.col("mae"), F.col("persistence_mae")))
    )


def severe_weather_forecast(
    summaries: DataFrame,
    spec: WindowSpec = WindowSpec(),
    prior_strength: float = 10.0,
    severe_conditions: tuple[str, ...] = SEVERE_CONDITIONS,
) -> DataFrame:
    """Probability that each place's next one and two windows end in severe weather.

    "Next" is after the newest window of all places: the chain carries a quiet place's last
    state over the windows it missed. A place without any transition takes the all-place rates.

    ``summaries`` are sliding window summaries (``window_end``, ``city``,
    ``condition_main``). A window's successor is the window of the same place
    that ends ``summary_minutes`` later; the pair is found with an equi-join
    on (place, end time), one partner per window.
    """
    width = spec.summary_minutes * 60
    states = summaries.select(
        "city",
        F.unix_seconds(F.col("window_end")).alias("_end"),
        F.coalesce(F.col("condition_main").isin(list(severe_conditions)), F.lit(False)).alias("severe"),
    )
    nxt = states.select(
        "city", (F.col("_end") - width).alias("_end"), F.col("severe").alias("next_severe")
    )
    pairs = states.join(nxt, ["city", "_end"])
    per_city = pairs.groupBy("city").agg(
        F.count_if(F.col("severe")).alias("_from_s"),
        F.count_if(F.col("severe") & F.col("next_severe")).alias("_s_s"),
        F.count_if(~F.col("severe")).alias("_from_c"),
        F.count_if(~F.col("severe") & F.col("next_severe")).alias("_c_s"),
    )
    prior = per_city.agg(
        F.try_divide(F.sum("_s_s"), F.sum("_from_s")).alias("_p_ss"),
        F.try_divide(F.sum("_c_s"), F.sum("_from_c")).alias("_p_cs"),
    ).select(F.coalesce("_p_ss", F.lit(0.5)).alias("_p_ss"), F.coalesce("_p_cs", F.lit(0.0)).alias("_p_cs"))
    a = F.lit(prior_strength)
    latest = states.groupBy("city").agg(F.max_by("severe", "_end").alias("currently_severe"), F.max("_end").alias("_end"))
    whole = latest.agg(F.max("_end").alias("_now")).crossJoin(prior)
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("_from_s", "_s_s", "_from_c", "_c_s")]
    every = latest.join(per_city, "city", "left").select("city", "currently_severe", "_end", *counts)
    rates = every.crossJoin(F.broadcast(whole)).select(
        "city",
        "currently_severe",
        "_end",
        "_now",
        ((F.col("_s_s") + a * F.col("_p_ss")) / (F.col("_from_s") + a)).alias("p_stay_severe"),
        ((F.col("_c_s") + a * F.col("_p_cs")) / (F.col("_from_c") + a)).alias("p_become_severe"),
        (F.col("_from_s") + F.col("_from_c")).alias("transitions"),
    )
    # k windows after its last state a two-state chain is at its long-run share plus a rest that
    # shrinks by the same factor in every window.
    factor = F.col("p_stay_severe") - F.col("p_become_severe")
    share = F.when(factor < 1, F.col("p_become_severe") / (F.lit(1.0) - factor)).otherwise(F.col("currently_severe").cast("double"))
    ahead = F.ceil((F.col("_now") - F.col("_end")) / width) + 1
    out = rates.withColumn("p1", share + (F.col("currently_severe").cast("double") - share) * F.pow(factor, ahead))
    p2 = F.col("p1") * F.col("p_stay_severe") + (F.lit(1.0) - F.col("p1")) * F.col("p_become_severe")
    return out.select(
        "city",
        event_time("_now").alias("window_end"),
        "currently_severe",
        F.col("p1").alias("p_severe_next_window"),
        p2.alias("p_severe_window_after"),
        (F.col("p1") >= 0.5).alias("severe_expected"),
        F.coalesce(F.col("transitions"), F.lit(0)).cast("long").alias("transitions"),
    )
