"""List, read and write individual files from Spark tasks.

Spark's file sources cannot control file names, ignore zero-byte files, skip names that start with
an underscore, and list all files in a single process. Tasks therefore access files directly
through Arrow file systems (local, HDFS, S3, GCS and Azure). Paths are relative to a base location.
"""

import re
from collections.abc import Iterator, Sequence
from posixpath import dirname
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderhouse.runtime.filesystem import Folder
from tenderhouse.runtime.frames import union
from tenderhouse.runtime.scratch import materialize_with_metrics
from tenderhouse.runtime.session import write_defaults
from tenderhouse.runtime.sizing import shuffle_partitions

# A full page is about half a megabyte.
FILES_PER_BATCH = 64
NAMES_PER_BATCH = 10_000


def file_system(spark: SparkSession, location: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at ``location``."""
    uri = Folder(spark, location).uri
    if uri.startswith("file:"):
        return fs.SubTreeFileSystem(uri.removeprefix("file:"), fs.LocalFileSystem())
    filesystem, path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return fs.SubTreeFileSystem(path, filesystem)


def _repartition_paths(df: DataFrame, column: str) -> DataFrame:
    """Repartition by path. The rows are so small that Spark would otherwise use a single task."""
    spark = df.sparkSession
    num_partitions = min(
        shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, column)


def list_files(
    folders: DataFrame, location: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Recursively list the ``path`` and size in ``bytes`` of every file under each ``folder``.

    Traversal is breadth-first, so a task lists individual folders rather than an entire subtree.
    The result is repartitioned for parallel reads. Each file inherits the ``passthrough_cols``
    of its ``folder``.
    """
    filesystem = file_system(folders.sparkSession, location)
    passthrough_ddl = [
        f"`{name}` {dtype}" for name, dtype in folders.select(*passthrough_cols).dtypes
    ]
    schema = ", ".join(
        ["path string", "bytes bigint", "is_file boolean", *passthrough_ddl]
    )

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, folder in enumerate(batch["folder"].to_pylist()):
                entries = filesystem.get_file_info(fs.FileSelector(folder))
                for start in range(0, len(entries), NAMES_PER_BATCH):
                    chunk = pa.RecordBatch.from_pylist(
                        [
                            {
                                "path": entry.path,
                                "bytes": entry.size or 0,
                                "is_file": entry.is_file,
                            }
                            for entry in entries[start : start + NAMES_PER_BATCH]
                        ]
                    )
                    for name in passthrough_cols:
                        chunk = chunk.append_column(
                            name, pa.repeat(batch[name][row_index], len(chunk))
                        )
                    yield chunk

    files_by_level, is_folder = [], ~F.col("is_file")
    while True:
        listing = _repartition_paths(
            folders.select("folder", *passthrough_cols), "folder"
        ).mapInArrow(list_folders, schema)
        listing, metrics = materialize_with_metrics(
            listing, folders=F.count_if(is_folder)
        )
        files_by_level.append(listing.filter("is_file").drop("is_file"))
        if not metrics["folders"]:
            return _repartition_paths(union(files_by_level), "path")
        folders = listing.filter(is_folder).select(
            F.col("path").alias("folder"), *passthrough_cols
        )


def read_file_text(spark: SparkSession, location: str) -> Column:
    """Return a column with the text of the file at ``path``, or null if it is not valid UTF-8.

    Only files that pass the caller's filters are opened, and none if the column is not selected.
    Storage errors fail the task so that Spark retries it; an outage is never treated as a corrupt
    file.
    """
    filesystem = file_system(spark, location)

    @F.arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            for start in range(0, len(paths), FILES_PER_BATCH):
                contents = []
                for path in paths.slice(start, FILES_PER_BATCH).to_pylist():
                    with filesystem.open_input_file(path) as stream:
                        contents.append(stream.read())
                yield pa.array(contents, pa.binary())

    return F.try_validate_utf8(read_files("path").cast("string"))


def write_files_lazily(
    df: DataFrame,
    location: str,
    path: Column,
    text: Column,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return a DataFrame that writes each row's ``text`` to its ``path`` when evaluated.

    The result contains ``path`` and ``passthrough_cols``. Null text produces an empty file, and
    a null path produces no file. Each file is written under a temporary name and renamed once
    complete, so task retries are idempotent.
    """
    filesystem = file_system(df.sparkSession, location)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            to_write = batch.select(["path", "content"]).filter(
                batch["path"].is_valid()
            )
            for folder in set(map(dirname, to_write["path"].to_pylist())):
                filesystem.create_dir(folder)
            for target_path, content in zip(
                to_write["path"].to_pylist(), to_write["content"]
            ):
                temp_path = f"{dirname(target_path)}/.{uuid4().hex}.draft"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_py() or b"")
                filesystem.move(temp_path, target_path)
            yield batch.drop_columns("content")

    files = df.select(
        *passthrough_cols, path.alias("path"), text.cast("binary").alias("content")
    )
    return files.mapInArrow(write_batches, files.drop("content").schema)


def write_files(df: DataFrame, location: str, path: Column, text: Column) -> int:
    """Write the files eagerly and return the input row count."""
    with write_defaults(df.sparkSession):
        return write_files_lazily(df, location, path, text).count()
