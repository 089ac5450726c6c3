"""Builders for small test tables. Rows are dicts, and omitted columns default to null."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tenderhouse.schemas import AMOUNT_COLUMNS, STAR_SCHEMAS, TABLE_SCHEMAS
from tenderhouse.sources.star import Star

NOW = datetime(2026, 3, 21)

# Defaults for non-nullable columns. The first column of these tables defaults to the row number.
REQUIRED_COLUMN_DEFAULTS = {
    "paginas_brutas": {"ano_mes": "202401", "gravado_em": NOW},
    "contratos_brutos": {"ano_mes": "202401", "recebido_em": NOW},
    "contratos_silver": {"ano_mes_coleta": "202401", "data_coleta": NOW},
    "silver_revisto": {"ano_mes_coleta": "202401", "data_coleta": NOW},
    "fato_contratos": {},
}


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = TABLE_SCHEMAS[table]
    if table in REQUIRED_COLUMN_DEFAULTS:
        rows = [
            {schema.names[0]: i, **REQUIRED_COLUMN_DEFAULTS[table], **row}
            for i, row in enumerate(rows, 1)
        ]
    if table == "fato_contratos":
        for row in rows:
            non_null_columns = [
                name for name in AMOUNT_COLUMNS if row.get(name) is not None
            ]
            row.update({name: Decimal(str(row[name])) for name in non_null_columns})
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_table_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), TABLE_SCHEMAS[table])


def make_df_from_columns(spark: SparkSession, **columns: Iterable) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def make_star(
    spark: SparkSession, facts: Iterable[Mapping], **dimensions: Iterable[Mapping]
) -> Star:
    tables = {"fato_contratos": facts, **dimensions}
    return Star.from_frames(
        {
            name: make_table_df(spark, name, tables.get(name, ()))
            for name in STAR_SCHEMAS
        }
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Append one Parquet file to each given table in ``data_dir``."""
    for table, rows in tables.items():
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def page(number: int, *records: Mapping, month: str = "202401") -> dict:
    return {"pagina": number, "ano_mes": month, "conteudo": json.dumps(records)}


def record(
    contract_id: str | None, amount: object = 100, **extra_fields: object
) -> dict:
    return {"numeroControle": contract_id, "valorGlobal": amount, **extra_fields}


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
