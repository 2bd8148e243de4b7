"""Recommended session settings fill gaps and never override explicit choices."""

from __future__ import annotations

from ovenstat.session import CLUSTER_DEFAULTS, apply_defaults, shuffles_for, tuned_builder


def test_apply_defaults_keeps_explicit_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    had = spark.conf.getAll.get(key)
    apply_defaults(spark, {"spark.sql.shuffle.partitions": "4000"})
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get(key) == (had or CLUSTER_DEFAULTS[key])


def test_tuned_builder_carries_settings():
    builder = tuned_builder(overrides={"spark.sql.shuffle.partitions": "123"})
    assert builder._options["spark.sql.shuffle.partitions"] == "123"
    assert builder._options["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_large_tables_get_more_shuffle_tasks(spark):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    with shuffles_for(spark, 10):
        assert spark.conf.get(setting) == before
    with shuffles_for(spark, 300_000_001):
        assert spark.conf.get(setting) == "301"
    assert spark.conf.get(setting) == before
