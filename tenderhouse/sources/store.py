"""Parquet table storage with atomic, snapshot-based commits.

Plain Parquet has no transactions, so every write goes to a new folder and becomes visible only
when a small snapshot file references it::

    <store>/snapshots/00000007.json
    <store>/<table>/version=<id>/part-*.parquet
    <store>/<table>/version=<id>/<month column>=202401/part-*.parquet

A job that fails before committing leaves orphaned folders that readers never see. Files are
never overwritten or deleted here, so a job can read a table while writing its next version.
A store supports only one writer at a time.
"""

import json
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderhouse.runtime.filesystem import Folder
from tenderhouse.runtime.frames import empty_df, union
from tenderhouse.runtime.scratch import scratch_folder
from tenderhouse.runtime.session import run_concurrently

SNAPSHOTS_DIR = "snapshots"

# Spark writes null and empty partition values to the same folder, so empty strings use a sentinel.
NULL_MONTH = "__HIVE_DEFAULT_PARTITION__"
EMPTY_MONTH = "__EMPTY__"


@dataclass
class TableManifest:
    """A table's schema and data paths. All but attached paths are relative to the store."""

    schema: dict
    month_column: str | None = None
    folders: list[str] = field(default_factory=list)
    month_of_folder: dict[str, str | None] = field(default_factory=dict)
    # External files, and the months that have been overwritten since they were attached.
    attached: list[str] = field(default_factory=list)
    superseded: list[str] = field(default_factory=list)


@dataclass
class Snapshot:
    """A store's table manifests and metadata at a point in time."""

    tables: dict[str, TableManifest] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> "Snapshot":
        payload = json.loads(text)
        tables = {
            name: TableManifest(**manifest)
            for name, manifest in payload["tables"].items()
        }
        return cls(tables, payload["notes"])


class TableStore:
    """The tables stored under a root folder, as of its latest snapshot."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.uri = Folder(spark, location).uri
        self._log = Folder(spark, f"{self.uri}/{SNAPSHOTS_DIR}")
        latest = self._log.last("*.json")
        self._number = int(latest.removesuffix(".json")) if latest else 0
        self._snapshot = (
            Snapshot.parse(self._log.read_text(latest)) if latest else Snapshot()
        )

    @property
    def tables(self) -> list[str]:
        return sorted(self._snapshot.tables)

    def note(self, key: str, default: Any = None) -> Any:
        """Return a small metadata value that a job committed alongside its tables."""
        return deepcopy(self._snapshot.notes.get(key, default))

    def months(self, table: str) -> set[str]:
        """Return the month partitions of ``table``, excluding attached external data."""
        manifest = self._snapshot.tables.get(table)
        return set(manifest.month_of_folder.values()) if manifest else set()

    def read(
        self,
        table: str,
        fallback_schema: StructType | None = None,
        months: Collection[str] | None = None,
    ) -> DataFrame:
        """Read ``table``. Filters on its month column benefit from partition pruning.

        If ``months`` is given, only those months are read, and other partitions are not listed.
        """
        manifest = self._snapshot.tables.get(table)
        if manifest is None:
            if fallback_schema is None:
                raise ValueError(
                    f"{self.uri} has no table {table!r}; it has {self.tables}"
                )
            return empty_df(self.spark, fallback_schema)

        schema = StructType.fromJson(manifest.schema)
        dfs = []
        if folders := manifest.attached + self._uris(manifest.folders):
            df = self.spark.read.schema(schema).parquet(*folders)
            if manifest.superseded:
                month = F.col(manifest.month_column)
                df = df.filter(month.isNull() | ~month.isin(manifest.superseded))
            dfs.append(df)
        partitions = manifest.month_of_folder.items()
        selected_paths = [
            path for path, month in partitions if months is None or month in months
        ]
        if folders := self._uris(selected_paths):
            month = F.col(manifest.month_column)
            dfs.append(
                self.spark.read.schema(schema)
                .option("basePath", f"{self.uri}/{table}")
                .parquet(*folders)
                .withColumn(
                    manifest.month_column,
                    F.when(month == EMPTY_MONTH, "").otherwise(month),
                )
                .select(*schema.names)
            )
        df = union(dfs) if dfs else empty_df(self.spark, schema)
        return (
            df
            if months is None
            else df.filter(F.col(manifest.month_column).isin(*months))
        )

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Stage changes, then write them and commit atomically when the block exits."""
        update = Update(self, deepcopy(self._snapshot))
        yield update
        snapshot = update.write()
        if snapshot != self._snapshot:
            self._log.create_text(
                f"{self._number + 1:08d}.json", json.dumps(asdict(snapshot))
            )
            self._number, self._snapshot = self._number + 1, snapshot

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables in a single atomic commit."""
        with self.update() as update:
            for table, df in tables.items():
                update.replace(table, df)

    def compact(self, table: str) -> None:
        """Rewrite a table to compact the small files left by repeated appends."""
        df = self.read(table)
        month_column = self._snapshot.tables[table].month_column
        with self.update() as update:
            update.replace(
                table, df.hint("rebalance", *filter(None, [month_column])), month_column
            )

    def unused_folders(self) -> list[str]:
        """Return folders not referenced by the latest snapshot, for a retention job to delete."""
        unreferenced = []
        for table, manifest in self._snapshot.tables.items():
            partitioned_versions = {
                path.rpartition("/")[0] for path in manifest.month_of_folder
            }
            for version in self.subfolders(table):
                if version in partitioned_versions:
                    unreferenced += set(self.subfolders(version)) - set(
                        manifest.month_of_folder
                    )
                elif version not in manifest.folders:
                    unreferenced.append(version)
        return self._uris(sorted(unreferenced))

    def subfolders(self, path: str) -> list[str]:
        """List a table's version folders, or a version's month partition folders."""
        names = Folder(self.spark, f"{self.uri}/{path}").names()
        return [f"{path}/{name}" for name in names if "=" in name]

    def _uris(self, paths: Iterable[str]) -> list[str]:
        return [f"{self.uri}/{path}" for path in paths]


class Update:
    """Staged changes to a store that are committed atomically."""

    def __init__(self, store: TableStore, snapshot: Snapshot):
        self.store = store
        self._snapshot = snapshot
        self._writes: list[tuple[str, DataFrame]] = []

    def note(self, key: str, value: Any) -> None:
        self._snapshot.notes[key] = value

    def create(
        self, table: str, schema: StructType, month_column: str | None = None
    ) -> None:
        """Create or replace ``table`` as an empty table, partitioned by ``month_column`` if set."""
        self._snapshot.tables[table] = TableManifest(schema.jsonValue(), month_column)

    def attach(self, table: str, location: str) -> None:
        """Register existing Parquet files as part of ``table`` without copying them."""
        self._snapshot.tables[table].attached.append(
            Folder(self.store.spark, location).uri
        )

    def append(
        self, table: str, df: DataFrame, month_column: str | None = None
    ) -> None:
        """Append ``df``, creating the table if needed. Each task writes one file per month."""
        if table not in self._snapshot.tables:
            self.create(table, df.schema, month_column)
        table_schema = StructType.fromJson(
            self._snapshot.tables[table].schema
        ).simpleString()
        if df.schema.simpleString() != table_schema:
            raise ValueError(
                f"{table} holds {table_schema}, not {df.schema.simpleString()}"
            )
        self._writes.append((table, df))

    def replace(
        self, table: str, df: DataFrame, month_column: str | None = None
    ) -> None:
        self.create(table, df.schema, month_column)
        self.append(table, df)

    def replace_months(
        self, table: str, df: DataFrame, month_column: str, months: Collection[str]
    ) -> None:
        """Drop the partitions for ``months``, then append ``df``. Other months keep their files."""
        self.append(table, df, month_column)
        manifest = self._snapshot.tables[table]
        manifest.month_of_folder = {
            path: month
            for path, month in manifest.month_of_folder.items()
            if month not in months
        }
        if manifest.attached:
            manifest.superseded = sorted({*manifest.superseded, *months})

    def write(self) -> Snapshot:
        """Write each staged DataFrame to a new folder and return the snapshot referencing them."""
        writes = [partial(self._write, table, df) for table, df in self._writes]
        run_concurrently(self.store.spark, writes)
        return self._snapshot

    def _write(self, table: str, df: DataFrame) -> None:
        manifest = self._snapshot.tables[table]
        version = f"{table}/version=v{uuid4().hex[:16]}"
        uri = f"{self.store.uri}/{version}"
        column = manifest.month_column
        if column is None:
            df.write.parquet(uri, compression="snappy")
            manifest.folders.append(version)
            return

        partition_value = F.when(F.col(column) == "", EMPTY_MONTH).otherwise(
            F.col(column)
        )
        df.withColumn(column, partition_value).write.parquet(
            uri, partitionBy=column, compression="snappy"
        )
        for path in self.store.subfolders(version):
            month = unquote(path.removeprefix(f"{version}/{column}="))
            manifest.month_of_folder[path] = {NULL_MONTH: None, EMPTY_MONTH: ""}.get(
                month, month
            )


def output_store(spark: SparkSession, location: str | None) -> TableStore:
    """Return the store at ``location``, or a new one in scratch space if no location is given."""
    return TableStore(spark, location or scratch_folder(spark, "store"))
