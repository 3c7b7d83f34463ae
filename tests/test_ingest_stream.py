"""The ingest stream lands every record once across restarts, with an independent echo."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from meteoflow.schema import MESSAGE_SCHEMA
from meteoflow.sources.messages import read_message_stream
from meteoflow.streaming.ingest import await_all, start_ingest

# A weather document made up for the test.
DOC = {"name": "Oslo", "dt": 1704110400, "main": {"temp": 1.5, "feels_like": 0.5, "humidity": 80}, "weather": []}


def _write(spark, folder, name, offsets):
    rows = [
        (None, json.dumps(dict(DOC, dt=DOC["dt"] + 60 * o)).encode(), "weather", 0, o, None, 0) for o in offsets
    ]
    tmp = folder + "-tmp-" + name
    spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("timestamp", F.current_timestamp()).coalesce(1).write.parquet(tmp)
    (part,) = [n for n in os.listdir(tmp) if n.endswith(".parquet")]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(tmp, part), os.path.join(folder, name + ".parquet"))


def _run(spark, src, table, ckpt):
    queries = start_ingest(read_message_stream(spark, files=src), table, ckpt, available_now=True)
    assert len(queries) == 2 and queries[0].id != queries[1].id
    await_all(queries)


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / n) for n in ("topic", "table", "ckpt"))
    _write(spark, src, "a", range(0, 5))
    _run(spark, src, table, ckpt)
    _write(spark, src, "b", range(5, 9))
    _run(spark, src, table, ckpt)
    _run(spark, src, table, ckpt)
    landed = spark.read.parquet(table)
    assert sorted(r.offset for r in landed.select("offset").collect()) == list(range(9))
    assert "event_date" in landed.columns
    assert {r.condition_main for r in landed.collect()} == {None}
