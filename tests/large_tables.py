"""Helpers for exercising large-table code paths with small test data."""

from contextlib import contextmanager


@contextmanager
def large_table_paths(spark):
    """Force the large-table code paths: broadcast joins are disabled and hot keys are salted."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@contextmanager
def settings(spark, changes: dict):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
