"""Spark session settings that the jobs rely on."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Lazily evaluated results depend on these, so they stay set on every session passed in.
REQUIRED_SETTINGS = {
    # Accept JSON objects with duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Tuning defaults for sessions created by this library. Explicitly set values take precedence.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Forum text compresses well and is expensive to process, so a few hundred kilobytes justify a
    # task when cores are idle. Large inputs are not affected.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

# Applied while writing a staging table, whose shuffle files are not needed afterwards.
STAGING_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Limit the Arrow batch size when sending long text to Python. Spark defaults to 64 MB, and a worker
# uses several times the batch size in memory. A single value above the limit is still sent whole.
TEXT_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**21)}

# Static settings for sessions created by this library; these cannot be changed after startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A single export compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults for all streaming queries. They accept arbitrarily late data, so state outgrows the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Reference count and original value for each (session, setting) overridden by ``using``.
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_ORIGINAL_VALUES: dict[tuple[SparkSession, str], str | None] = {}
_LOCK = threading.Lock()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def configure_for_pages(spark: SparkSession) -> SparkSession:
    """Apply ``configure`` and default to small Arrow batches for sending pages to Python.

    Spark reads the batch size only at execution time, so the setting must remain in place.
    """
    _set_defaults(spark, TEXT_BATCH_SETTINGS)
    return configure(spark)


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults that are not set on the session, ignoring temporary overrides."""
    with _LOCK:
        session_values = {
            name: _ORIGINAL_VALUES.get((spark, name), spark.conf.get(name, None))
            for name in defaults
        }
    return {
        name: value for name, value in defaults.items() if session_values[name] is None
    }


def _set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Permanently apply the defaults that are not already set on the session."""
    for name, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(name, value)


@contextmanager
def using(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override settings, restoring each when the last block using it exits on any thread."""
    with _LOCK:
        for name, value in settings.items():
            _ORIGINAL_VALUES.setdefault((spark, name), spark.conf.get(name, None))
            _SETTING_REF_COUNTS[spark, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _LOCK:
            for name in settings:
                _SETTING_REF_COUNTS[spark, name] -= 1
                if not _SETTING_REF_COUNTS[spark, name]:
                    del _SETTING_REF_COUNTS[spark, name]
                    spark.conf.unset(name)
                    if (
                        original_value := _ORIGINAL_VALUES.pop((spark, name))
                    ) is not None:
                        spark.conf.set(name, original_value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("forumflow")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _set_defaults(spark, DEFAULT_SETTINGS)
    return configure(spark)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to ``repartition`` prevents AQE from coalescing partitions that are small
    in bytes but expensive to process downstream.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
