"""Scoring and classification rules on hand-worked boundary rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from meteoflow.functions import rules as R

# Window figures made up for the test, with each rule's expected result worked by hand:
# city, t, h, w, v, c, colour, outdoor, leisure, beach, flag, travel score, tier
CASES = [
    ("Paris", 17.0, 59.0, 5.0, 8000.0, "Clear", "green", 100, 30, None, "Cold", 5, 3),
    ("Paris", 24.0, 60.0, 5.25, 8001.0, "Clouds", "orange", 75, 100, None, "Comfortable", 4, 2),
    ("Paris", 18.0, 76.0, 1.0, 9000.0, "Mist", "orange", 65, 70, None, "Humid", 3, 1),
    ("Paris", 25.0, 50.0, 1.0, 9000.0, "Rain", "red", 0, 70, None, "Severe Weather", 3, 0),
    ("Paris", 15.0, 50.0, 1.0, 9000.0, "Drizzle", "green", 25, 30, None, "Cold", 3, 1),
    ("Paris", 10.0, 50.0, 1.0, 9000.0, "Clouds", "orange", 50, 60, None, "Cold", 3, 2),
    ("Dubai", 27.0, 75.0, 4.5, 9000.0, "Clear", "green", 40, 100, 80, "Comfortable", 4, 2),
    ("Dubai", 32.0, 80.0, 4.25, 9000.0, "Clear", "green", 40, 60, 100, "Hot", 3, 1),
    ("Dubai", 30.0, 50.0, 1.0, 9000.0, "Thunderstorm", "red", 0, 30, 20, "Severe Weather", 2, 0),
    ("Dubai", 30.0, 50.0, 1.0, 9000.0, "Snow", "red", 0, 30, 70, "Severe Weather", 2, 1),
    ("Sydney", 9.0, 50.0, 9.0, 1000.0, "Rain", "red", 0, 0, 0, "Severe Weather", 1, 0),
    ("Bali", 28.0, 80.0, 2.0, 9000.0, "Clouds", "orange", 0, 100, 70, "Humid", 3, 2),
    ("Malé", 20.0, 50.0, 2.0, 9000.0, "Clear", "green", 0, 100, 50, "Comfortable", 5, 3),
    ("Puerto Princesa City", 30.0, 50.0, 2.0, 9000.0, "Clear", "green", 50, 60, None, "Hot", 4, 2),
    ("Sydney", None, 90.0, None, None, None, "green", 0, 0, 0, "Comfortable", 1, 1),
]

SCHEMA = (
    "city string, temperature double, humidity double, wind_speed double, visibility double, "
    "condition_main string, colour string, outdoor int, leisure int, beach int, flag string, "
    "travel int, tier int"
)


def test_rules_match_worked_rows(spark):
    df = spark.createDataFrame(CASES, SCHEMA)
    got = df.select(
        R.severity_colour().alias("colour"),
        R.outdoor_points().alias("outdoor"),
        R.leisure_points().alias("leisure"),
        R.beach_points().alias("beach"),
        R.discomfort_flag().alias("flag"),
        R.travel_score().alias("travel"),
        R.suitability_tier().alias("tier"),
    ).collect()
    expected = [c[6:] for c in CASES]
    assert [tuple(r) for r in got] == expected


def test_decomposed_male_is_not_a_beach(spark):
    decomposed = "Male\u0301"
    df = spark.createDataFrame([(decomposed, 30.0, 2.0, "Clear")], "city string, temperature double, wind_speed double, condition_main string")
    assert df.select(R.beach_points()).first()[0] is None


def test_predictability_clips_and_bands(spark):
    df = spark.createDataFrame(
        [(12.0, 10.0, 2.0), (0.0, 60.0, 0.0), (0.0, 0.0, 10.0), (None, 1.0, 1.0), (0.0, 0.0, 0.0)],
        "temp_volatility double, humidity_volatility double, wind_volatility double",
    )
    rows = df.select(R.predictability_score().alias("s")).select("s", R.predictability_band("s").alias("b")).collect()
    assert [(r.s, r.b) for r in rows] == [
        (0.0, "red"),
        (70.0, "orange"),
        (50.0, "red"),
        (None, "red"),
        (100.0, "darkgreen"),
    ]


def test_promotion_strategy_on_rounded_inputs(spark):
    from meteoflow.functions.numeric import round_half_even

    df = spark.createDataFrame([(28.04, 50.0, 0.65), (29.0, 50.0, 0.65), (14.9, 90.0, 0.9)], "t double, h double, r double")
    rows = df.select(
        R.promotion_strategy(round_half_even(F.col("t"), 1), F.col("h"), F.col("r")).alias("s")
    ).collect()
    assert [r.s.split(" Promotions")[0] for r in rows] == ["Flexible", "Summer", "Winter"]


def test_rounding_is_half_even_by_scaling(spark):
    from meteoflow.functions.numeric import round_half_even

    df = spark.createDataFrame([(0.545,), (0.575,), (2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got[:3] == [0.55, 0.57, 2.5] and got[3] is None
