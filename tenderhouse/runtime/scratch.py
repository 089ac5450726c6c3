"""Scratch space and intermediate tables.

Data is stored under the cluster's ``spark.checkpoint.dir``, so it survives executor loss. Each
scratch location gets a new subdirectory, and only those subdirectories are ever deleted.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tenderhouse.runtime.filesystem import Folder
from tenderhouse.runtime.session import run_concurrently, write_defaults

_scope: ContextVar[list[Folder] | None] = ContextVar("scratch_scope", default=None)


def _new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tenderhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, f"{checkpoint_dir}/{prefix}-{uuid4().hex}")


def _write_and_read(spark: SparkSession, rows: DataFrame, uri: str) -> DataFrame:
    with write_defaults(rows.sparkSession):
        rows.write.parquet(uri, mode="append")
    return spark.read.schema(rows.schema).parquet(uri)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory accessible to all executors and return its URI.

    It is deleted when the enclosing :func:`scratch_scope` exits, or at application shutdown if
    no scope is active.
    """
    folder = _new_scratch_folder(spark, prefix)
    folder.file_system.mkdirs(folder.path)
    if (scoped_folders := _scope.get()) is None:
        folder.file_system.deleteOnExit(folder.path)
    else:
        scoped_folders.append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created inside the block on exit.

    Yields a function that materializes a result outside the scope, so that it outlives the block.
    """
    outer_context, scoped_folders = copy_context(), []
    token = _scope.set(scoped_folders)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.file_system.delete(folder.path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives the planner the actual size for choosing a join strategy.
    """
    spark = rows.sparkSession
    return _write_and_read(spark, rows, scratch_folder(spark, "table"))


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return it with the named aggregates observed during the write."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the ``with`` block exits.

    ``spark`` is the session used to read the table back and defaults to ``rows.sparkSession``.
    """
    spark = spark or rows.sparkSession
    folder = _new_scratch_folder(spark, "stage")
    try:
        yield _write_and_read(spark, rows, folder.uri)
    finally:
        folder.file_system.delete(folder.path, True)
