"""Helpers to run NumPy code on texts, groups and model arrays in memory-bounded Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderhouse.llm.arrays import chunks, run_offsets
from tenderhouse.runtime.session import expose_package_to_workers

Batches = Iterator[pa.RecordBatch]

# Model arrays are shuffled in slices of this many values, each summed by one task.
VALUES_PER_SLICE = 16_384

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024 * 1024


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session has already configured one.

    Both the JVM and Python retain off-heap memory several times the size of their largest batch.
    """
    expose_package_to_workers(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def chunk_text_batches(batches: Batches) -> Batches:
    """Split batches so that the ``text`` column of each is of bounded size."""
    for batch in batches:
        for chunk in chunks(batch["text"]):
            yield batch[chunk]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to bounded chunks of ``text``, returning a column of ``return_type``."""

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(texts):
                yield func(texts[chunk])

    _configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_to_chunks, return_type)(text)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``func`` on batches of complete groups, passing the start offsets of the groups.

    Unlike ``applyInArrow``, this has no per-group overhead. ``key`` must be a non-null long
    column, and the caller is responsible for bounding group sizes.
    """

    def process_groups(batches: list[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        batch = pa.concat_batches(batches)
        return func(batch, run_offsets(batch[key].to_numpy()))

    def process_partition(batches: Batches) -> Batches:
        group_buffer = []
        for batch in batches:
            last_group_start = int(run_offsets(batch[key].to_numpy())[-2])
            if (
                last_group_start
                or group_buffer
                and group_buffer[0][key][0] != batch[key][0]
            ):
                yield from process_groups([*group_buffer, batch[:last_group_start]])
                group_buffer = []
            group_buffer.append(batch[last_group_start:])
        if group_buffer:
            yield from process_groups(group_buffer)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def sum_partition_arrays(
    df: DataFrame,
    func: Callable[[Batches], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of the given ``shape`` that ``func`` yields for the partitions of ``df``.

    Arrays are summed slice by slice in a shuffle, so the driver collects only one, regardless of
    the number of tasks. Slices are serialized as float32 and accumulated as float64.
    """
    schema = "start long, numbers binary"

    def slice_arrays(batches: Batches) -> Batches:
        for array in func(batches):
            flat = array.astype(np.float32, copy=False).ravel()
            starts = range(0, len(flat), VALUES_PER_SLICE)
            packed_slices = [
                flat[start : start + VALUES_PER_SLICE].tobytes() for start in starts
            ]
            yield pa.record_batch({"start": list(starts), "numbers": packed_slices})

    def sum_slices(batches: Batches) -> Batches:
        totals = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["numbers"]):
                addend = np.frombuffer(values.as_buffer(), np.float32)
                totals[start] = totals.get(start, 0) + addend.astype(np.float64)
        for start, values in totals.items():
            packed = values.astype(np.float32).tobytes()
            yield pa.record_batch({"start": [start], "numbers": [packed]})

    total = np.zeros(shape, np.float32)
    slices = map_batches(
        map_batches(df, slice_arrays, schema).repartition("start"), sum_slices, schema
    )
    for start, values in slices.collect():
        total.reshape(-1)[start : start + VALUES_PER_SLICE] = np.frombuffer(
            values, np.float32
        )
    return total
