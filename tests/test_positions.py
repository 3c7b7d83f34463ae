"""Distributed positions and prior maxima against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from meteoflow.operators.positions import with_position, with_prior_max


def test_positions_follow_the_order(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, 1, 2, 3]), rnd.choice(["a", "b", "c"])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k int, s string")
    got = with_position(df, [F.col("k"), F.col("s"), F.col("id")], partitions=7).collect()
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[0]))
    assert [r.id for r in sorted(got, key=lambda r: r.position)] == [r[0] for r in expected]
    assert sorted(r.position for r in got) == list(range(1, 501))


def test_prior_max_over_blocks(spark):
    rnd = random.Random(3)
    seqs = rnd.sample(range(10_000), 300)
    rows = [(s, rnd.randint(0, 1000)) for s in seqs]
    df = spark.createDataFrame(rows, "seq long, v long")
    got = {r.seq: r.prior_max for r in with_prior_max(df, "v", block_rows=8, levels=3).collect()}
    best = None
    for s, v in sorted(rows):
        assert got[s] == best
        best = v if best is None else max(best, v)


def test_prior_max_levels_agree(spark):
    rnd = random.Random(4)
    rows = [(s, rnd.randint(0, 50) if rnd.random() > 0.1 else None) for s in rnd.sample(range(5000), 400)]
    df = spark.createDataFrame(rows, "seq long, v long")
    one = {r.seq: r.prior_max for r in with_prior_max(df, "v", block_rows=16, levels=1).collect()}
    three = {r.seq: r.prior_max for r in with_prior_max(df, "v", block_rows=4, levels=3).collect()}
    assert one == three
