"""The stream jobs spread a large table over tasks and state partitions."""

from __future__ import annotations

import pytest
from meteoflow.session import at_least_partitions

from .readings_rows import epoch

START = epoch("2024-03-01 10:00:00")


def test_state_partitions_are_raised_only_for_the_start(spark):
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    with at_least_partitions(spark, int(usual) + 5):
        assert int(spark.conf.get(name)) == int(usual) + 5
    with at_least_partitions(spark, 0):
        assert spark.conf.get(name) == usual
    assert spark.conf.get(name) == usual
