"""Validation suites for raw records. Rule failures are reported but never block a job."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderhouse.plans.cleaning import contract_id
from tenderhouse.quality.rules import (
    Rule,
    between,
    evaluate_rules,
    exists,
    in_set,
    matches_regex,
    not_null,
    unique,
    verdict,
)
from tenderhouse.runtime.scratch import materialize_with_metrics
from tenderhouse.schemas import RECORD_SCHEMA
from tenderhouse.sources.pages import JsonKeys, filter_latest_months, page_records
from tenderhouse.sources.store import TableStore

RULE_RESULTS_TABLE = "rule_results"
VERDICT_TABLE = "verdict"

ID_FIELDS = ("numero_controle", "numero_controle_compra")
CNPJ_PATTERN = r"\A[0-9]{14}\z"
ISO_DATE_PREFIX_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
PERSON_TYPES = ("PJ", "PF")
CONTRACT_YEARS = (2020, 2026)


class NoRecordsError(ValueError):
    """Raised when there are no records to validate, so empty input is not reported as a success."""


@dataclass(frozen=True)
class ValidationSuite:
    """Rules to run on the latest ``months`` months of pages, or on all months if ``None``."""

    rules: Sequence[Rule]
    months: int | None = None


def core_rules(
    cnpj_share: float, max_amount: float, amount_share: float
) -> tuple[Rule, ...]:
    """Build the five rules that the tolerant and recent suites apply with different thresholds."""
    return (
        not_null("id", name="id_not_null"),
        matches_regex(
            "orgao_entidade.cnpj", CNPJ_PATTERN, cnpj_share, name="cnpj_format"
        ),
        between("valor_global", 0, max_amount, amount_share, name="valor_global_range"),
        in_set("tipo_pessoa", PERSON_TYPES, name="tipo_pessoa_set"),
        between("ano_contrato", *CONTRACT_YEARS, name="ano_contrato_range"),
    )


TOLERANT_SUITE = ValidationSuite(
    core_rules(cnpj_share=0.95, max_amount=2e10, amount_share=0.99), months=66
)
RECENT_SUITE = ValidationSuite(
    core_rules(cnpj_share=0.98, max_amount=1e11, amount_share=1.0), months=3
)

EXTENDED_RULES = (
    exists("ni_fornecedor"),
    not_null("ni_fornecedor"),
    not_null("id"),
    not_null("orgao_entidade.cnpj"),
    not_null("valor_global"),
    not_null("data_assinatura"),
    not_null("data_publicacao"),
    not_null("tipo_contrato.nome"),
    not_null("categoria_processo.nome"),
    unique("id"),
    between("valor_global", 0, 1e11),
    between("valor_inicial", 0, 1e11),
    between("ano_contrato", *CONTRACT_YEARS),
    matches_regex("data_assinatura", ISO_DATE_PREFIX_PATTERN),
    in_set("tipo_pessoa", PERSON_TYPES),
)
EXTENDED_SUITE = ValidationSuite(EXTENDED_RULES)


def with_id(records_df: DataFrame) -> DataFrame:
    """Add the ``id`` that cleaning would derive, leaving other columns unchanged for validation."""
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in ID_FIELDS
        if name not in records_df.columns
    }
    return (
        records_df.withColumns(missing_cols)
        .withColumn("id", contract_id())
        .drop(*missing_cols)
    )


def validate(
    store: TableStore,
    records_df: DataFrame,
    rules: Sequence[Rule],
    require_records: bool = False,
) -> DataFrame:
    """Validate ``records_df``, publish the rule results and summary, and return the results."""
    results_df, metrics = materialize_with_metrics(
        evaluate_rules(with_id(records_df), rules), rows=F.max("row_count")
    )
    if require_records and metrics["rows"] == 0:
        raise NoRecordsError("the chosen months hold no record")
    store.publish({RULE_RESULTS_TABLE: results_df, VERDICT_TABLE: verdict(results_df)})
    return store.read(RULE_RESULTS_TABLE)


def validate_pages(
    store: TableStore,
    pages_df: DataFrame,
    suite: ValidationSuite,
    json_keys: JsonKeys | None = None,
) -> DataFrame:
    """Run ``suite`` on raw pages, parsing only the ID fields and those its rules reference."""
    required_fields = {*ID_FIELDS, *(rule.column.split(".")[0] for rule in suite.rules)}
    fields = [name for name in RECORD_SCHEMA.names if name in required_fields]
    records_df = page_records(
        filter_latest_months(pages_df, suite.months), fields, json_keys
    )
    return validate(store, records_df, suite.rules, require_records=True)
