"""Spark session configuration and a helper for running independent jobs concurrently."""

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from starloom.sources.files import Files

STARTUP_SETTINGS = {
    # Beyond 2,000 partitions Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # One load generates more classes than the default cache holds, and the next load reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# These are compressed sizes. Sorting or aggregating the rows takes many times more memory.
SCAN_BYTES_PER_TASK = 8 * 2**20
SHUFFLE_BYTES_PER_TASK = 16 * 2**20
INPUT_BYTES_PER_PARTITION = 4 * 2**20


def build_session(
    name: str = "starloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. SQL settings passed here or to spark-submit override the defaults."""
    builder = SparkSession.builder.appName(name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the same config plus SQL overrides. The original is unchanged."""
    session = spark.newSession()
    runtime_overrides = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in runtime_overrides:
        # A later getOrCreate may have recorded static configs, which cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def with_scaled_partitions(spark: SparkSession, paths: Iterable[str]) -> SparkSession:
    """Return a session with partition counts scaled for sorting or aggregating these files.

    Spark's shuffle partition count is otherwise fixed, so task size grows with the input.
    Existing settings that already produce smaller partitions are preserved.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": SCAN_BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES_PER_TASK,
    }
    settings = {
        key: min(get_setting_bytes(spark, key), limit) for key, limit in limits.items()
    }
    min_partitions = sum(map(Files(spark).size, paths)) // INPUT_BYTES_PER_PARTITION
    for key in (
        "shuffle.partitions",
        "adaptive.coalescePartitions.initialPartitionNum",
    ):
        if configured := spark.conf.get(f"spark.sql.{key}"):
            settings[f"spark.sql.{key}"] = max(int(configured), min_partitions)
    return with_settings(spark, {key: str(value) for key, value in settings.items()})


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return the value of a size setting, such as ``64MB``, in bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def run_in_parallel(spark: SparkSession, tasks: Iterable[Callable]) -> list:
    """Run independent Spark jobs concurrently and return their results in order.

    Waits for all tasks to finish before raising the first error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]
