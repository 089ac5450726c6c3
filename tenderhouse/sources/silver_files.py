"""Read the silver table from any supported layout, including plain folders with corrupt files."""

import logging
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderhouse.functions.numbers import null_to_zero
from tenderhouse.operators.joins import lookup_join
from tenderhouse.operators.ranking import with_running_total
from tenderhouse.runtime.filesystem import Folder
from tenderhouse.runtime.frames import strings_to_df
from tenderhouse.runtime.scratch import materialize
from tenderhouse.schemas import MONTH_COLUMN, TABLE_SCHEMAS
from tenderhouse.sources.files import file_system, list_files
from tenderhouse.sources.store import TableStore
from tenderhouse.sources.tables import read_table, table_path

SILVER_TABLE = "contratos_silver"
UNREADABLE_FILES_TABLE = "unreadable_files"

# Spark ignores names that start with a dot, or that start with an underscore and contain no "=".
HIDDEN_PATH_PATTERN = r"(?:\A|/)(?:\.|_[^/=]*(?:/|\z))|\._COPYING_\z"

# Broadcast threshold for the list of readable files, on the order of a million files.
# Larger lists are joined without a broadcast.
FILE_LIST_BYTES = 64 * 1024 * 1024
MAX_LOGGED_FILES = 20

log = logging.getLogger(__name__)


@dataclass
class SilverFolder:
    """A folder of historical Parquet files, read with the current schema.

    Missing columns are read as null. Files are never partially loaded: a file is unreadable
    unless decoding all its columns yields the row count recorded in its footer.
    """

    spark: SparkSession
    location: str

    @cached_property
    def footers(self) -> DataFrame:
        """Each file's ``path``, size in ``bytes`` and footer row count (``announced``).

        If the footer cannot be read, the count is null and ``reason`` contains the error.
        """
        filesystem = file_system(self.spark, self.location)

        def read_footer(path: str) -> tuple[int | None, str | None]:
            with filesystem.open_input_file(path) as stream:
                try:
                    return pq.read_metadata(stream).num_rows, None
                except (pa.ArrowInvalid, OSError) as error:
                    return None, str(error).splitlines()[0]

        @F.arrow_udf("announced bigint, reason string")
        def read_footers(paths: pa.Array) -> pa.Array:
            result_type = pa.struct({"announced": pa.int64(), "reason": pa.string()})
            return pa.array(map(read_footer, paths.to_pylist()), result_type)

        all_files = list_files(strings_to_df(self.spark, "folder", [""]), self.location)
        data_files = all_files.filter(~F.col("path").rlike(HIDDEN_PATH_PATTERN))
        with_footers = data_files.withColumn("footer", read_footers("path"))
        return materialize(with_footers.select("path", "bytes", "footer.*"))

    @cached_property
    def files(self) -> DataFrame:
        """Like :attr:`footers`, but also sets ``reason`` for files whose data fails to decode."""
        # Keep a checksum over all columns to force the scan to decode them.
        aggregates = F.count("*").alias("decoded"), F.bit_xor(F.xxhash64("*")).alias(
            "checksum"
        )
        scan_stats = self._scan().groupBy("path").agg(*aggregates)
        row_count = null_to_zero("decoded")
        message = F.format_string(
            "only %d of its %d rows can be read", row_count, "announced"
        )
        reason = F.coalesce("reason", F.when(row_count != F.col("announced"), message))
        validated = self.footers.join(scan_stats, "path", "left").withColumn(
            "reason", reason
        )
        return materialize(validated.drop("decoded"))

    def unreadable(self) -> DataFrame:
        return self.files.filter(F.col("reason").isNotNull()).select(
            "path", "bytes", "reason"
        )

    def rows(self) -> DataFrame:
        """Return rows from readable files, deriving missing ``ordem`` from path and row order."""
        readable_files = self.files.filter(F.col("reason").isNull()).select(
            "path", "announced"
        )
        offsets = with_running_total(readable_files, "announced", ["path"]).select(
            "path", (F.col("running_total") - F.col("announced")).alias("start")
        )
        joined = lookup_join(
            self._scan(), offsets, ["path"], "inner", "place", FILE_LIST_BYTES
        )
        numbered = joined.withColumn(
            "ordem", F.coalesce("ordem", F.col("start") + F.col("place"))
        )
        return numbered.select(*TABLE_SCHEMAS[SILVER_TABLE].names)

    def _scan(self) -> DataFrame:
        reader = self.spark.read.schema(TABLE_SCHEMAS[SILVER_TABLE]).option(
            "ignoreCorruptFiles", True
        )
        decoded_uri = F.url_decode(
            F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
        )
        absolute_path = F.regexp_replace(decoded_uri, r"\A[^:/]+:(//[^/]*)?", "")
        root = Folder(self.spark, self.location).path.toUri().getPath().rstrip("/")
        return reader.parquet(self.location).select(
            "*",
            F.substr(absolute_path, F.lit(len(root) + 2)).alias("path"),
            F.col("_metadata.row_index").alias("place"),
        )


def extract_month_from_path() -> Column:
    """Extract the month from a ``path`` containing ``<column>=202401/`` or ``<name>_2024_01.``."""
    partition_month = F.regexp_extract(
        "path", rf"(?:\A|/)(?:{MONTH_COLUMN}|ano_mes|mes)=([^/]+)/", 1
    )
    filename_month = F.replace(
        F.regexp_extract("path", r"([0-9]{4}_[0-9]{2})\.[^/]*\z", 1), F.lit("_")
    )
    return F.coalesce(
        F.nullif(F.url_decode(partition_month), F.lit("")),
        F.nullif(filename_month, F.lit("")),
    )


def open_silver(
    spark: SparkSession, location: str, skip_unreadable: bool = True
) -> DataFrame:
    """Read the silver table from a store, a data folder, a Parquet folder or a single file.

    Unreadable files in a folder are logged and skipped, or raise ``ValueError`` if
    ``skip_unreadable`` is false. A table in a data folder is only fully decoded for validation
    if at least one of its footers is corrupt.
    """
    silver_path = table_path(location, SILVER_TABLE)
    if Folder(spark, silver_path).exists():
        folder = SilverFolder(spark, silver_path)
        if (
            Folder(spark, silver_path).is_file()
            or folder.footers.dropna(subset="reason").isEmpty()
        ):
            return read_table(spark, location, SILVER_TABLE)
    elif Folder(spark, location).is_file():
        df = spark.read.schema(TABLE_SCHEMAS[SILVER_TABLE]).parquet(location)
        return df.withColumn("ordem", F.coalesce("ordem", "_metadata.row_index"))
    elif (store := TableStore(spark, location)).tables:
        return store.read(SILVER_TABLE)
    else:
        folder = SilverFolder(spark, location)

    for path, _, reason in folder.unreadable().orderBy("path").take(MAX_LOGGED_FILES):
        if not skip_unreadable:
            raise ValueError(f"{path} is unreadable: {reason}")
        log.warning("%s is unreadable and left out: %s", path, reason)
    return folder.rows()


def month_coverage(silver: DataFrame) -> DataFrame:
    """Summarize coverage by month.

    Returns the row count, non-null counts for the two most recently added columns, and the
    latest publication date.
    """
    return silver.groupBy(MONTH_COLUMN).agg(
        F.count("*").alias("n_contratos"),
        F.count("valor_parcelas").alias("with_parcelas"),
        F.count("nome_unidade").alias("with_unidade"),
        F.max("data_publicacao").alias("ultima_publicacao"),
    )


def audit_silver_files(store: TableStore, location: str) -> DataFrame:
    """Write a report of unreadable files to ``store`` and return monthly coverage for the rest."""
    folder = SilverFolder(store.spark, location)
    store.publish({UNREADABLE_FILES_TABLE: folder.unreadable()})
    return month_coverage(folder.rows())
