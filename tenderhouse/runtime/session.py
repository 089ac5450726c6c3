"""Spark session setup and configuration tuned for these jobs."""

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# A full page is about 0.5 MB of text, so the default 4,096-row batch would not fit in task memory.
PARQUET_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "256"}

DEFAULT_SPARK_CONF = {
    **PARQUET_BATCH_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution sizes output files and splits skewed month and join partitions.
    "spark.sql.adaptive.enabled": "true",
    # A run compiles a few hundred classes. The codegen cache holds 100 by default, and session
    # class loader isolation slows down every compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Listing 20 years of monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "240",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``spark-submit`` and cluster settings override the defaults."""
    app_conf = {
        "spark.app.name": "tenderhouse",
        "spark.ui.showConsoleProgress": "false",
    }
    app_conf.update(settings or {})
    if master:
        app_conf["spark.master"] = master
    # The submitted settings are only available after the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(app_conf.items())))
    submitted_conf = SparkConf()
    defaults = {
        key: value
        for key, value in DEFAULT_SPARK_CONF.items()
        if not submitted_conf.contains(key)
    }
    return SparkSession.builder.config(map={**defaults, **app_conf}).getOrCreate()


def expose_package_to_workers(spark: SparkSession) -> None:
    """In local mode, extend the workers' ``PYTHONPATH`` so this package need not be installed."""
    sc = spark.sparkContext
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    project_root = str(Path(__file__).resolve().parents[2])
    if sc.master.startswith("local") and project_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, project_root])
        )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` inside the block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            elif value != settings[key]:
                spark.conf.set(key, value)


def write_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply default write settings, skipping any already set on the session."""
    num_cores = spark.sparkContext.defaultParallelism
    defaults = {
        **PARQUET_BATCH_CONF,
        # The JVM does not JIT-compile larger methods; cleaning two dozen columns would generate one.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # On a single machine, even small writes benefit from parallel tasks. On a large cluster,
        # one task per core would produce thousands of small files.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": f"{min(16 * num_cores, 32_768)}k",
    }
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return temporary_settings(spark, missing_conf)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Write settings are applied once around all actions to avoid races on the session config.
    """
    with write_defaults(spark), ThreadPoolExecutor(
        max_workers=max(len(actions), 1)
    ) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
