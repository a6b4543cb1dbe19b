"""Spark session defaults and accessors for the tuning settings used by the operators."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs write one checkpoint per iteration; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Observed metrics arrive as listener events, so task event bursts must not overflow the queue.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    # Recording a Python call site per column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BYTE_SIZE = re.compile(r"(-?\d+)\s*([kmgtp]?)b?")
_BYTE_PREFIXES = ("", "k", "m", "g", "t", "p")


def build_session(
    app_name: str = "trackmill", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to `spark-submit`."""
    config = {**DEFAULT_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def min_hot_key_rows(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be treated as hot and split across tasks."""
    return int(spark.conf.get("spark.trackmill.minHotKeyRows", "10000"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; negative if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, prefix = _BYTE_SIZE.fullmatch(threshold.strip().lower()).groups()
    return int(number) * 1024 ** _BYTE_PREFIXES.index(prefix)
