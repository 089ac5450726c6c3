"""DuckDB SQL equivalents of the validation and profiling queries."""

from collections.abc import Iterable

from tenderhouse.functions.sql import (
    PLAUSIBLE_AMOUNT,
    RECORD_ID,
    YEAR,
    key,
    number,
    page_records,
    ratio,
    strip_whitespace,
)
from tenderhouse.schemas import SILVER_SCHEMA


def _union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


def _out_of_range(text: str, low: float, high: float) -> str:
    return f"NOT coalesce({number(text)} BETWEEN {low} AND {high}, false)"


def core_rules_sql(
    records: str, cnpj_share: str, max_amount: float, amount_share: str
) -> str:
    """Build SQL returning the checked ``value`` and a ``bad`` violation flag per record and rule."""
    rule_specs = [
        ("cnpj_format", "cnpj", "NOT regexp_full_match(cnpj, '[0-9]{14}')", cnpj_share),
        (
            "valor_global_range",
            "amount",
            _out_of_range("amount", 0, max_amount),
            amount_share,
        ),
        ("tipo_pessoa_set", "kind", "kind NOT IN ('PJ', 'PF')", "1"),
        (
            "ano_contrato_range",
            "contract_year",
            _out_of_range("contract_year", 2020, 2026),
            "1",
        ),
    ]
    return _union_all(
        [
            f"""SELECT *, 'id_not_null' AS rule, id AS value, true AS is_checked, id IS NULL AS bad,
                1.00 AS needed FROM {records}""",
            *[
                f"""SELECT *, '{rule}', {column}, {column} IS NOT NULL,
                    {column} IS NOT NULL AND {violation_expr}, {threshold} FROM {records}"""
                for rule, column, violation_expr, threshold in rule_specs
            ],
        ]
    )


def feed_values(feed_table: str = "contratos_brutos") -> str:
    return f"""(SELECT ordem, ano_mes, recebido_em, {RECORD_ID} AS id, orgao_entidade.cnpj AS cnpj,
        valor_global AS amount, tipo_pessoa AS kind, ano_contrato AS contract_year FROM {feed_table})"""


_RULE_RESULT = """count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (bad) AS violations,
    100.0::DOUBLE * violations / nullif(count(*) FILTER (is_checked), 0) AS violation_pct,
    count(*) FILTER (is_checked AND NOT bad)
        >= min(needed) * count(*) FILTER (is_checked) AS success"""


def _page_suite_sql(
    months: int, cnpj_share: str, max_amount: float, amount_share: str
) -> str:
    return f"""
    WITH latest AS (
        SELECT * FROM paginas_brutas QUALIFY dense_rank() OVER (ORDER BY ano_mes DESC) <= {months}
    ),
    records AS (
        SELECT coalesce(nullif({key("numeroControle")}, ''), {key("numeroControleCompra")}) AS id,
               {key("orgaoEntidade.cnpj")} AS cnpj, {key("valorGlobal")} AS amount,
               {key("tipoPessoa")} AS kind, {key("anoContrato")} AS contract_year
        FROM ({page_records("latest")})
    )
    SELECT rule, {_RULE_RESULT}
    FROM ({core_rules_sql("records", cnpj_share, max_amount, amount_share)}) GROUP BY rule
    """


SUITE_TOLERANT = _page_suite_sql(66, "0.95", 2e10, "0.99")

SUITE_RECENT = _page_suite_sql(3, "0.98", 1e11, "1")

_FEED_FINDINGS = core_rules_sql(feed_values(), "0.95", 2e10, "0.99")

SUITE_SUMMARY = f"""
SELECT ano_mes, max(row_count) AS row_count, count(*)::INT AS rules_evaluated,
       count(*) FILTER (success)::INT AS rules_passed,
       count(*) FILTER (NOT success)::INT AS rules_failed,
       100.0::DOUBLE * rules_passed / count(*) AS success_pct, bool_and(success) AS success
FROM (SELECT ano_mes, rule, {_RULE_RESULT} FROM ({_FEED_FINDINGS}) GROUP BY ano_mes, rule)
GROUP BY ano_mes
"""

VIOLATION_SAMPLES = f"""
SELECT rule,
       (row_number() OVER (PARTITION BY rule ORDER BY count(*) DESC, min(ordem)))::INT AS rank,
       value AS offending_value, count(*) AS occurrences, min(ordem) AS first_ordem
FROM ({_FEED_FINDINGS}) WHERE bad GROUP BY rule, value QUALIFY rank <= 20
"""

_REQUIRED = (
    """ni_fornecedor id orgao_entidade.cnpj valor_global data_assinatura data_publicacao
    tipo_contrato.nome categoria_processo.nome""".split()
)

SUITE_EXTENDED = _union_all(
    f"""SELECT '{rule}' AS rule, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(value) AS null_count, count(*) FILTER (is_checked AND {violation_expr}) AS violations,
        100.0::DOUBLE * violations / nullif(count(*) FILTER (is_checked), 0) AS violation_pct,
        violations = 0 AS success
    FROM (
        SELECT {column} AS value, '{rule}' = 'not_null' OR value IS NOT NULL AS is_checked,
               count(*) OVER (PARTITION BY id) AS copies
        FROM (SELECT *, {RECORD_ID} AS id FROM contratos_brutos)
    )"""
    for rule, column, violation_expr in [
        ("exists", "ni_fornecedor", "false"),
        *[("not_null", column, "value IS NULL") for column in _REQUIRED],
        ("unique", "id", "copies > 1"),
        ("between", "valor_global", _out_of_range("value", 0, 1e11)),
        ("between", "valor_inicial", _out_of_range("value", 0, 1e11)),
        ("between", "ano_contrato", _out_of_range("value", 2020, 2026)),
        ("regex", "data_assinatura", r"NOT regexp_matches(value, '^\d{4}-\d\d-\d\d')"),
        ("in_set", "tipo_pessoa", "value NOT IN ('PJ', 'PF')"),
    ]
)

RAW_NULL_RATES = f"""
WITH mapped AS (
    SELECT ano_mes, {RECORD_ID} AS id, orgao_entidade.cnpj AS orgao_entidade_id,
           orgao_entidade.razao_social AS orgao_entidade_nome, objeto_contrato,
           numero_contrato_empenho AS numero_contrato, processo,
           categoria_processo.id AS categoria_processo_id,
           categoria_processo.nome AS categoria_processo_nome,
           if(tipo_pessoa = 'PJ', ni_fornecedor, NULL) AS cnpj_contratada,
           nome_razao_social_fornecedor AS nome_contratada, valor_inicial, valor_global,
           coalesce(valor_parcela, valor_parcelas) AS valor_parcelas, data_assinatura,
           data_vigencia_inicio, data_vigencia_fim, situacao_contrato_id, situacao_contrato_nome,
           data_publicacao, ni_fornecedor, nome_razao_social_fornecedor,
           unidade_orgao.codigo_unidade, unidade_orgao.nome_unidade,
           tipo_contrato.id AS modalidade_id, tipo_contrato.nome AS modalidade_nome
    FROM contratos_brutos
)
SELECT ano_mes, column_name, count(*) - count(value) AS null_count,
       {ratio("100 * null_count", "count(*)", 2, 5)} AS null_pct
FROM mapped UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ano_mes))))
GROUP BY ano_mes, column_name HAVING null_pct > 0
"""

_ALSO_MISSING = {
    "string": strip_whitespace("value") + " = ''",
    "double": "isnan(value)",
}

_MISSING_COUNTS = _union_all(
    f"""SELECT '{column}' AS column_name, '{data_type}' AS data_type,
        count(*) FILTER (value IS NULL OR {_ALSO_MISSING.get(data_type, "false")}) AS missing,
        {ratio("100 * missing", "count(*)", 4, 7)} AS missing_pct
    FROM (SELECT {column} AS value FROM contratos_silver)"""
    for column, data_type in (
        (field.name, field.dataType.simpleString()) for field in SILVER_SCHEMA
    )
)

COLUMN_PROFILE = f"""
SELECT *, coalesce(missing_pct > 10, false) AS flagged FROM ({_MISSING_COUNTS})
ORDER BY missing_pct DESC, column_name
"""

SENTINEL_ZERO_RATES = _union_all(
    f"""SELECT '{column}' AS column_name,
        count(*) FILTER ({column} IS NULL OR {column} = 0 OR isnan({column})) AS zeros,
        100.0::DOUBLE * zeros / nullif(count(*), 0) AS zero_pct, 2 * zeros > count(*) AS flagged
    FROM contratos_silver"""
    for column in (
        "valor_inicial",
        "valor_parcelas",
        "situacao_contrato_id",
        "modalidade_id",
    )
)

PROFILE_OVERVIEW = f"""
SELECT count(*) AS total_rows, count(*) FILTER ({PLAUSIBLE_AMOUNT}) AS valid_rows,
       total_rows - valid_rows AS discarded_rows,
       100.0::DOUBLE * discarded_rows / nullif(total_rows, 0) AS discarded_pct,
       count(DISTINCT ano_mes_coleta) AS n_months,
       strftime(min(signed), '%Y-%m') AS first_month, strftime(max(signed), '%Y-%m') AS last_month,
       count(*) FILTER (signed < '2021-01-01' OR signed > '2026-12-31') AS date_outliers,
       100.0::DOUBLE * date_outliers / nullif(total_rows, 0) AS date_outlier_pct
FROM (SELECT *, if({PLAUSIBLE_AMOUNT}, data_assinatura, NULL) AS signed FROM contratos_silver)
"""

QUALITY_REPORT = f"""
SELECT column_name AS issue, missing AS affected, missing_pct AS pct,
       CASE WHEN missing_pct > 30 THEN 'CRÍTICO' WHEN missing_pct > 10 THEN 'ALTO'
            ELSE 'BAIXO' END AS level
FROM ({_MISSING_COUNTS}) WHERE missing_pct > 0
UNION ALL
SELECT 'data_assinatura (fora de 2021-2026)', date_outliers,
       {ratio("100 * date_outliers", "total_rows", 4, 7)},
       if(100 * date_outliers > total_rows, 'ALTO', 'BAIXO')
FROM ({PROFILE_OVERVIEW}) WHERE date_outliers > 0
ORDER BY pct DESC, issue
"""

DESCRIBE_AMOUNT = f"""
SELECT count(*) AS n, fsum(v) / 1e9 AS total_bilhoes, favg(v) AS media,
       stddev_samp(v) AS desvio_padrao, min(v) AS minimo, max(v) AS maximo,
       quantile_cont(v, 0.01) AS p01, quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.25) AS p25,
       median(v) AS mediana, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.95) AS p95,
       quantile_cont(v, 0.99) AS p99
FROM (SELECT valor_global AS v FROM contratos_silver WHERE {PLAUSIBLE_AMOUNT})
"""

PROFILE_BY_YEAR = f"""
SELECT {YEAR} AS ano, count(*) AS n_contratos, fsum(valor_global) / 1e9 AS valor_bilhoes,
       favg(valor_global) AS media, median(valor_global) AS mediana
FROM contratos_silver WHERE {PLAUSIBLE_AMOUNT} AND data_assinatura IS NOT NULL GROUP BY ALL
ORDER BY ano
"""

TOP_TYPES = f"""
SELECT modalidade_nome, count(*) AS n_contratos, fsum(valor_global) / 1e9 AS valor_bilhoes
FROM contratos_silver WHERE {PLAUSIBLE_AMOUNT} GROUP BY ALL
ORDER BY n_contratos DESC, modalidade_nome LIMIT 10
"""

_KEYS = {
    "dim_orgaos": "orgao_entidade_id",
    "dim_fornecedores": "cnpj_contratada",
    "dim_modalidades": "id_modalidade",
    "dim_situacoes": "id_situacao",
}

INTEGRITY_CHECK = _union_all(
    f"""SELECT '{key_type}' AS kind, '{table}' AS table_name, '{column}' AS column_name,
        count(*) AS checked, count(*) FILTER (bad) AS violations,
        count(DISTINCT value) FILTER (bad) AS distinct_values, violations = 0 AS passed
    FROM (SELECT value, {violation_expr} AS bad FROM (SELECT {column} AS value FROM {table})
          WHERE '{key_type}' = 'primary' OR value IS NOT NULL)"""
    for key_type, table, column, violation_expr in [
        *[
            (
                "primary",
                table,
                column,
                "value IS NULL OR count(*) OVER (PARTITION BY value) > 1",
            )
            for table, column in {"fato_contratos": "id_contrato", **_KEYS}.items()
        ],
        *[
            (
                "foreign",
                "fato_contratos",
                column,
                f"value NOT IN (SELECT {column} FROM {table})",
            )
            for table, column in _KEYS.items()
        ],
        *[
            (
                "foreign",
                "fato_contratos",
                f"data_{event}",
                "year(value) NOT BETWEEN 2021 AND 2030",
            )
            for event in ("assinatura", "vigencia_inicio", "vigencia_fim", "publicacao")
        ],
    ]
)
