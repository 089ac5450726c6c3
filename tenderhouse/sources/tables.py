"""Read input tables by name using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from tenderhouse.runtime.filesystem import Folder
from tenderhouse.schemas import TABLE_SCHEMAS, columns
from tenderhouse.sources.store import TableStore

# Maximum micro-batch size, which limits the work lost if a stream stops partway through a backlog.
BATCH_BYTES = 256 * 1024**3


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a stream that picks up files as they are added."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))


def read_present_columns(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like :func:`read_table`, but omit columns missing from all files instead of null-filling."""
    path = table_path(data_dir, table)
    file_schema = spark.read.option("mergeSchema", True).parquet(path).schema
    return spark.read.schema(
        _intersect_types(TABLE_SCHEMAS[table], file_schema)
    ).parquet(path)


def _intersect_types(declared: DataType, actual: DataType) -> DataType:
    if not (isinstance(declared, StructType) and isinstance(actual, StructType)):
        return declared
    common_fields = [field for field in declared if field.name in actual.names]
    return columns(
        **{
            f.name: _intersect_types(f.dataType, actual[f.name].dataType)
            for f in common_fields
        }
    )


def open_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read ``table`` from a data directory, a table store or a Parquet path, in that order."""
    if Folder(spark, table_path(location, table)).exists():
        return read_table(spark, location, table)
    store = TableStore(spark, location)
    return (
        store.read(table)
        if store.tables
        else spark.read.schema(TABLE_SCHEMAS[table]).parquet(location)
    )
