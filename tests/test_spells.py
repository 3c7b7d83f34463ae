"""Alert changes and severe spells over several micro-batches, restarts and repeated batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from meteoflow.streaming import changes as C


@pytest.fixture
def folders(tmp_path):
    return {k: str(tmp_path / k) for k in ("src", "out", "ckpt")}


SPELLS = {"Oslo": [range(20, 130), range(165, 170)], "Dubai": [], "Bali": [range(0, 5), range(30, 31), range(100, 300)]}


def test_repeated_batch_changes_nothing(spark, folders):
    schema = "window_end timestamp, city string, temperature double, humidity double, condition_main string, flag string"

    def alerts(*rows):
        return spark.createDataFrame([(f"2026-05-04 {t}:00", c, 1.0, 2.0, None, f) for t, c, f in rows], schema.replace("timestamp", "string", 1)).withColumn(
            "window_end", F.to_timestamp("window_end")
        )

    flags, out = f"{folders['ckpt']}/flags", folders["out"]
    C.write_changes(alerts(("10:00", "A", "Hot"), ("10:05", "A", "Hot"), ("10:00", "B", "Cold")), 0, out, flags)
    assert C.write_changes(alerts(), 1, out, flags) is None
    second = alerts(("10:10", "A", "Hot"), ("10:15", "A", "Humid"))
    for _ in range(2):
        C.write_changes(second, 2, out, flags)
    C.write_changes(alerts(("11:00", "B", "Cold"), ("11:05", "B", "Comfortable"), ("11:00", "A", "Humid")), 3, out, flags)
    rows = spark.read.schema(C.CHANGE_SCHEMA).parquet(out).orderBy("window_end", "city").collect()
    assert [(r.city, r.previous_flag, r.flag) for r in rows] == [
        ("A", None, "Hot"),
        ("B", None, "Cold"),
        ("A", "Hot", "Humid"),
        ("B", "Cold", "Comfortable"),
    ]
