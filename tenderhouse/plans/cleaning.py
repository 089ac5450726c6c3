"""Cleaning rules that transform raw records into silver rows.

Order matters. Records are deduplicated on the raw id first, and the amount cap is applied
afterwards: if the first record of a contract exceeds the cap, a later duplicate does not
replace it.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.functions.dates import read_timestamp, timestamp_ntz_literal
from tenderhouse.functions.numbers import (
    nan_to_null,
    null_to_zero,
    read_integer,
    read_number,
)
from tenderhouse.functions.text import text_or_empty
from tenderhouse.operators.ranking import deduplicate_by_key
from tenderhouse.schemas import (
    DOUBLE,
    LONG,
    MONTH_COLUMN,
    SILVER_SCHEMA,
    TEXT,
    TIMESTAMP,
)
from tenderhouse.settings import AMOUNT_CAP, AMOUNT_FLOOR

# Maps silver columns to their source fields where the names differ.
SOURCE_FIELD_MAPPING = {
    "orgao_entidade_id": "orgao_entidade.cnpj",
    "orgao_entidade_nome": "orgao_entidade.razao_social",
    "numero_contrato": "numero_contrato_empenho",
    "categoria_processo_id": "categoria_processo.id",
    "categoria_processo_nome": "categoria_processo.nome",
    "nome_contratada": "nome_razao_social_fornecedor",
    "codigo_unidade": "unidade_orgao.codigo_unidade",
    "nome_unidade": "unidade_orgao.nome_unidade",
    "modalidade_id": "tipo_contrato.id",
    "modalidade_nome": "tipo_contrato.nome",
}

# String parser for each silver type. Missing strings default to '' and missing numbers to 0.
PARSERS_BY_TYPE = {
    TEXT: text_or_empty,
    LONG: lambda text: null_to_zero(read_integer(text)),
    DOUBLE: lambda text: null_to_zero(read_number(text)),
    TIMESTAMP: read_timestamp,
}

COMPANY_PERSON_TYPE = "PJ"


def contract_id() -> Column:
    """Return the contract id, falling back to the purchase id if it is null or empty."""
    return F.coalesce(F.nullif("numero_controle", F.lit("")), "numero_controle_compra")


def source_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that define source order, since Spark does not preserve row order."""
    return ["ordem"] if "ordem" in df.columns else ["pagina", "posicao"]


def over_cap(amount: Column | str = "valor_global") -> Column:
    """Check whether an amount exceeds the plausibility cap. False for null and NaN."""
    return F.coalesce(nan_to_null(amount) > AMOUNT_CAP, F.lit(False))


def has_plausible_amount() -> Column:
    """Check that a cleaned amount is neither a placeholder nor over the cap."""
    return F.col("valor_global").between(AMOUNT_FLOOR, AMOUNT_CAP)


def raw_fields() -> dict[str, Column]:
    """Map each silver column sourced from the record to its raw string expression."""
    derived_cols = {
        "id": contract_id(),
        "cnpj_contratada": F.when(
            F.col("tipo_pessoa") == COMPANY_PERSON_TYPE, F.col("ni_fornecedor")
        ),
        "valor_parcelas": F.coalesce("valor_parcela", "valor_parcelas"),
    }
    return {
        name: (
            derived_cols[name]
            if name in derived_cols
            else F.col(SOURCE_FIELD_MAPPING.get(name, name))
        )
        for name in SILVER_SCHEMA.names
        if name not in (MONTH_COLUMN, "data_coleta")
    }


def flatten(raw_df: DataFrame) -> DataFrame:
    """Flatten raw records to the silver column names, keeping their month and source order."""
    fields = [expr.alias(name) for name, expr in raw_fields().items()]
    return raw_df.select(
        *fields, F.col("ano_mes").alias(MONTH_COLUMN), *source_order_columns(raw_df)
    )


def deduplicate_contracts(flat_df: DataFrame) -> DataFrame:
    """Keep the first record per month and id. Records without an id count as one contract."""
    return deduplicate_by_key(
        flat_df, [MONTH_COLUMN, "id"], source_order_columns(flat_df)
    )


def cast_to_silver_schema(flat_df: DataFrame, run_time: datetime) -> DataFrame:
    """Parse flattened strings into the silver types. Extra columns pass through unchanged."""
    typed_cols = {
        name: PARSERS_BY_TYPE[SILVER_SCHEMA[name].dataType](name)
        for name in raw_fields()
    }
    extra_cols = [name for name in flat_df.columns if name not in SILVER_SCHEMA.names]
    return flat_df.withColumns(
        {**typed_cols, "data_coleta": timestamp_ntz_literal(run_time)}
    ).select(*SILVER_SCHEMA.names, *extra_cols)


def clean(raw_df: DataFrame, run_time: datetime) -> DataFrame:
    """Clean raw records into silver rows, with the source order columns appended."""
    return clean_deduplicated(deduplicate_contracts(flatten(raw_df)), run_time)


def clean_deduplicated(flat_df: DataFrame, run_time: datetime) -> DataFrame:
    """Drop over-cap rows from flattened, deduplicated records and cast to the silver schema."""
    return cast_to_silver_schema(
        flat_df.filter(~over_cap(read_number("valor_global"))), run_time
    )


def record_count(raw_df: DataFrame) -> Column:
    """Return an aggregate that counts records, ignoring redeliveries, which only feeds have."""
    return F.count_distinct("ordem") if "ordem" in raw_df.columns else F.count("*")


def cleaning_counts(raw_df: DataFrame) -> DataFrame:
    """Count ``records`` per month and those :func:`clean` drops as duplicates or over the cap."""
    is_first_over_cap = F.min_by(
        over_cap(read_number("valor_global")), F.struct(*source_order_columns(raw_df))
    )
    return (
        raw_df.groupBy("ano_mes", contract_id().alias("id"))
        .agg(
            record_count(raw_df).alias("copies"), is_first_over_cap.alias("is_over_cap")
        )
        .groupBy("ano_mes")
        .agg(
            F.sum("copies").alias("records"),
            F.sum(F.col("copies") - 1).alias("duplicates"),
            F.count_if("is_over_cap").alias("over_cap"),
            F.count_if(~F.col("is_over_cap")).alias("kept"),
        )
    )
