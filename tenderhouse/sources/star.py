"""Storage-agnostic access to the gold star schema: one fact table and five dimensions."""

from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tenderhouse.schemas import STAR_SCHEMAS
from tenderhouse.sources.store import TableStore
from tenderhouse.sources.tables import read_table


class Star:
    """Star schema tables, loaded lazily and projected to their declared columns."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(
            lambda name: load_table(name).select(*STAR_SCHEMAS[name].names)
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Star":
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def from_store(cls, store: TableStore) -> "Star":
        """Load the star schema from ``store``, treating missing tables as empty."""
        return cls(lambda name: store.read(name, STAR_SCHEMAS[name]))

    @classmethod
    def from_frames(cls, tables: Mapping[str, DataFrame]) -> "Star":
        return cls(tables.__getitem__)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Star":
        """Load the star schema from a table store, falling back to a folder of Parquet tables."""
        store = TableStore(spark, location)
        return (
            cls.from_store(store) if store.tables else cls.from_folder(spark, location)
        )

    def create_views(self, tables: Iterable[str] = STAR_SCHEMAS) -> None:
        """Register ``tables`` as temporary views in the current session."""
        for name in tables:
            self.table(name).createOrReplaceTempView(name)

    @property
    def facts(self) -> DataFrame:
        return self.table("fato_contratos")

    @property
    def agencies(self) -> DataFrame:
        return self.table("dim_orgaos")

    @property
    def suppliers(self) -> DataFrame:
        return self.table("dim_fornecedores")

    @property
    def types(self) -> DataFrame:
        return self.table("dim_modalidades")

    @property
    def statuses(self) -> DataFrame:
        return self.table("dim_situacoes")
