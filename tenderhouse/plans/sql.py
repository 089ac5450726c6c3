"""DuckDB SQL equivalents of the batch jobs."""

from tenderhouse.functions.sql import (
    RECORD_ID,
    UNDER_CAP,
    key,
    number,
    page_records,
    text_or_null,
    ratio,
    strip_whitespace,
    timestamp,
)
from tenderhouse.sources.sql import API_MONTHS_CTES

PENDING_MONTHS = """
WITH months AS (
    SELECT fonte, unnest(range(DATE '2021-01-01', DATE '2026-04-01', INTERVAL 1 MONTH)) AS first_day
    FROM (SELECT fonte FROM manifestos UNION SELECT fonte FROM api_respostas)
)
SELECT c.fonte, strftime(first_day, '%Y%m') AS ano_mes,
       if(m.status = 'ok', 'look_back', 'no_manifest') AS reason,
       strftime(first_day, '%Y%m%d') AS data_inicial,
       strftime(last_day(first_day), '%Y%m%d') AS data_final
FROM months c
LEFT JOIN manifestos m ON m.fonte = c.fonte AND m.ano_mes = strftime(first_day, '%Y%m')
WHERE m.status IS DISTINCT FROM 'ok' OR first_day >= DATE '2025-09-01'
"""

_FINISHED_MONTHS_CTE = """
finished AS (
    SELECT fonte, ano_mes, true AS is_finished, coalesce(total_paginas, 0) AS manifesto_paginas,
           coalesce(total_registros, 0) AS manifesto_registros
    FROM manifestos WHERE status = 'ok'
)"""

LATE_ARRIVAL_CHECK = f"""
WITH {API_MONTHS_CTES}, {_FINISHED_MONTHS_CTE}
SELECT fonte, ano_mes, n AS api_paginas, announced AS api_registros,
       manifesto_paginas, manifesto_registros,
       is_finished IS NULL OR (ano_mes >= '202509' AND n > manifesto_paginas) AS refetch,
       NOT refetch AND announced > manifesto_registros AS missed_growth
FROM heads LEFT JOIN finished USING (fonte, ano_mes)
WHERE is_object
"""

BRONZE_INGEST = f"""
WITH {API_MONTHS_CTES}, {_FINISHED_MONTHS_CTE},
counted AS (
    SELECT fonte, ano_mes, count(*) AS answered, sum(len(records)) AS records,
           count(*) FILTER (pagina > 1 AND len(records) = 0) AS empty_pages
    FROM pages GROUP BY ALL
),
judged AS (
    SELECT *, CASE
        WHEN is_finished AND (ano_mes < '202509' OR n BETWEEN 1 AND manifesto_paginas)
            THEN 'skipped'
        WHEN n IS NULL OR coalesce(answered, 0) < n THEN 'failed'
        WHEN NOT is_object AND {strip_whitespace("head")} <> '' THEN 'failed'
        ELSE 'fetched' END AS outcome
    FROM (SELECT DISTINCT fonte, ano_mes FROM api_respostas)
    LEFT JOIN finished USING (fonte, ano_mes)
    LEFT JOIN heads USING (fonte, ano_mes)
    LEFT JOIN counted USING (fonte, ano_mes)
)
SELECT fonte, ano_mes, outcome, if(outcome = 'fetched', n, NULL) AS total_paginas,
       if(outcome = 'fetched', coalesce(records, 0), NULL)::BIGINT AS total_registros,
       if(outcome = 'fetched', coalesce(empty_pages, 0), NULL) AS paginas_vazias
FROM judged
"""


def _text_or_empty(expr: str) -> str:
    return f"coalesce({text_or_null(expr)}, '')"


def _amount_or_zero(expr: str) -> str:
    return f"coalesce({number(expr)}, 0)"


def _code_or_zero(expr: str) -> str:
    return f"coalesce(TRY_CAST(trunc({number(expr)}) AS BIGINT), 0)"


_COMPANY_ID = f"if({key('tipoPessoa')} = 'PJ', {key('niFornecedor')}, NULL)"
_INSTALMENT = f"coalesce({key('valorParcela')}, {key('valorParcelas')})"

SILVER_BUILD = f"""
SELECT {_text_or_empty("raw_id")} AS id,
       {_text_or_empty(key("orgaoEntidade.cnpj"))} AS orgao_entidade_id,
       {_text_or_empty(key("orgaoEntidade.razaoSocial"))} AS orgao_entidade_nome,
       {_text_or_empty(key("objetoContrato"))} AS objeto_contrato,
       {_text_or_empty(key("numeroContratoEmpenho"))} AS numero_contrato,
       {_text_or_empty(key("processo"))} AS processo,
       {_code_or_zero(key("categoriaProcesso.id"))} AS categoria_processo_id,
       {_text_or_empty(key("categoriaProcesso.nome"))} AS categoria_processo_nome,
       {_text_or_empty(_COMPANY_ID)} AS cnpj_contratada,
       {_text_or_empty(key("nomeRazaoSocialFornecedor"))} AS nome_contratada,
       {_amount_or_zero(key("valorInicial"))} AS valor_inicial,
       {_amount_or_zero(key("valorGlobal"))} AS valor_global,
       {_amount_or_zero(_INSTALMENT)} AS valor_parcelas,
       {timestamp(key("dataAssinatura"))} AS data_assinatura,
       {timestamp(key("dataVigenciaInicio"))} AS data_vigencia_inicio,
       {timestamp(key("dataVigenciaFim"))} AS data_vigencia_fim,
       {_code_or_zero(key("situacaoContratoId"))} AS situacao_contrato_id,
       {_text_or_empty(key("situacaoContratoNome"))} AS situacao_contrato_nome,
       {timestamp(key("dataPublicacao"))} AS data_publicacao,
       {_text_or_empty(key("niFornecedor"))} AS ni_fornecedor,
       {_text_or_empty(key("nomeRazaoSocialFornecedor"))} AS nome_razao_social_fornecedor,
       {_text_or_empty(key("unidadeOrgao.codigoUnidade"))} AS codigo_unidade,
       {_text_or_empty(key("unidadeOrgao.nomeUnidade"))} AS nome_unidade,
       {_code_or_zero(key("tipoContrato.id"))} AS modalidade_id,
       {_text_or_empty(key("tipoContrato.nome"))} AS modalidade_nome,
       ano_mes AS ano_mes_coleta, TIMESTAMP '2026-03-21' AS data_coleta, pagina, posicao
FROM (
    SELECT *, coalesce(nullif({key("numeroControle")}, ''), {key("numeroControleCompra")}) AS raw_id
    FROM ({page_records()})
    QUALIFY row_number() OVER (PARTITION BY ano_mes, raw_id ORDER BY pagina, posicao) = 1
)
WHERE valor_global <= 1e10
"""

INCREMENTAL_SILVER = f"""
WITH stored AS (
    SELECT ano_mes_coleta, 'kept' AS action, count(*) AS n_contratos,
           coalesce(sum(valor_global) FILTER (NOT isnan(valor_global)), 0) AS valor_total
    FROM contratos_silver GROUP BY ALL
),
cleaned AS (
    SELECT ano_mes_coleta, count(*) AS n, fsum(valor_global) AS total
    FROM ({SILVER_BUILD}) GROUP BY ALL
)
SELECT * FROM stored
UNION ALL
SELECT ano_mes_coleta,
       if(ano_mes_coleta IN (SELECT ano_mes FROM ({page_records()})), 'cleaned', 'empty'),
       coalesce(n, 0), coalesce(total, 0)
FROM (SELECT ano_mes AS ano_mes_coleta FROM paginas_brutas EXCEPT SELECT ano_mes_coleta FROM stored)
LEFT JOIN cleaned USING (ano_mes_coleta)
"""

LATE_MONTH_REFRESH = f"""
WITH records AS (
    SELECT DISTINCT ordem, ano_mes, {RECORD_ID} AS id, {_amount_or_zero("valor_global")} AS amount,
           recebido_em >= TIMESTAMP '2026-02-01' AS is_late
    FROM contratos_brutos
),
months AS (
    SELECT ano_mes, count(*) FILTER (is_late) AS late_records,
           CASE WHEN bool_and(is_late) THEN 'new' WHEN late_records = 0 THEN 'unchanged'
                WHEN ano_mes >= '202509' THEN 'rebuilt' ELSE 'frozen' END AS action
    FROM records GROUP BY ano_mes
),
firsts AS (
    SELECT ano_mes, amount FROM records JOIN months USING (ano_mes)
    WHERE action <> 'frozen' OR NOT is_late
    QUALIFY row_number() OVER (PARTITION BY ano_mes, id ORDER BY ordem) = 1
)
SELECT ano_mes, action, late_records, count(amount) AS n_contratos,
       coalesce(fsum(amount), 0) AS valor_total
FROM months LEFT JOIN (SELECT * FROM firsts WHERE amount <= 1e10) USING (ano_mes)
GROUP BY ALL
"""

CLEANING_RECONCILIATION = f"""
WITH judged AS (
    SELECT ano_mes, {number("valor_global")} AS amount, {timestamp("data_assinatura")} AS signed,
           CASE WHEN row_number() OVER (PARTITION BY ordem) > 1 THEN 'redelivered'
                WHEN ordem > min(ordem) OVER (PARTITION BY ano_mes, {RECORD_ID}) THEN 'duplicate'
                WHEN amount > 1e10 THEN 'over_cap' ELSE 'kept' END AS fate
    FROM contratos_brutos
)
SELECT ano_mes, count(*) AS raw_rows, count(*) FILTER (fate = 'redelivered') AS redelivered,
       count(*) FILTER (fate = 'duplicate') AS duplicates,
       count(*) FILTER (fate = 'over_cap') AS over_cap, count(*) FILTER (fate = 'kept') AS kept,
       count(*) FILTER (fate = 'kept' AND amount IS NULL) AS amount_defaulted,
       count(*) FILTER (fate = 'kept' AND signed IS NULL) AS date_nulled
FROM judged GROUP BY ALL
"""

_CALENDAR_DAYS = """
SELECT range::DATE AS id_data FROM range(DATE '2021-01-01', DATE '2031-01-01', INTERVAL 1 DAY)"""

GOLD_SETUP = f"WITH dim_tempo AS ({_CALENDAR_DAYS})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS key_column, count(*) AS n_rows,
        min({column})::VARCHAR AS first_key, max({column})::VARCHAR AS last_key FROM {table}"""
    for table, column in {
        "fato_contratos": "id_contrato",
        "dim_orgaos": "orgao_entidade_id",
        "dim_fornecedores": "cnpj_contratada",
        "dim_modalidades": "id_modalidade",
        "dim_situacoes": "id_situacao",
        "dim_tempo": "id_data",
    }.items()
)


def _recursive_monthly_load(pending: str, known_codes: str) -> str:
    """Build recursive CTEs that load the ``pending`` months in order, accumulating known codes."""
    return f"""
    remaining AS (SELECT * FROM {pending} WHERE {UNDER_CAP}),
    codes AS (
        SELECT ano_mes_coleta, code, arg_min({text_or_null("name")} IS NOT NULL, ordem) AS is_named
        FROM (
            SELECT ano_mes_coleta, ordem, 't' || modalidade_id AS code, modalidade_nome AS name
            FROM remaining WHERE modalidade_id <> 0
            UNION ALL
            SELECT ano_mes_coleta, ordem, 's' || situacao_contrato_id, situacao_contrato_nome
            FROM remaining WHERE situacao_contrato_id <> 0
        ) GROUP BY ALL
    ),
    steps AS (
        SELECT ano_mes_coleta, row_number() OVER (ORDER BY ano_mes_coleta) AS step,
               coalesce(list(code) FILTER (is_named), []) AS with_name,
               coalesce(list(code) FILTER (NOT is_named), []) AS without_name,
               ano_mes_coleta IN (
                   SELECT ano_mes_coleta
                   FROM remaining, unnest([valor_inicial, valor_global, valor_parcelas]) a(amount)
                   WHERE abs(amount) >= 1e16 AND NOT isnan(amount)
               ) AS overflows
        FROM (SELECT DISTINCT ano_mes_coleta FROM {pending}) LEFT JOIN codes USING (ano_mes_coleta)
        GROUP BY ano_mes_coleta
    ),
    walk(step, ano_mes_coleta, accepted, known) AS (
        SELECT 0::BIGINT, NULL::VARCHAR, false, coalesce(({known_codes}), [])::VARCHAR[]
        UNION ALL
        SELECT s.step, s.ano_mes_coleta, NOT overflows AND list_has_all(known, without_name) AS ok,
               if(ok, list_distinct(known || with_name), known)
        FROM walk w JOIN steps s ON s.step = w.step + 1
    ),
    inserted AS (
        SELECT * FROM remaining
        WHERE ano_mes_coleta IN (SELECT ano_mes_coleta FROM walk WHERE accepted)
    )"""


def _new_key_first_months(column: str, max_length: int, dimension: str) -> str:
    return f"""
    SELECT min(ano_mes_coleta) AS first_month
    FROM (SELECT ano_mes_coleta, {text_or_null(column, max_length)} AS k FROM inserted)
    WHERE k IS NOT NULL AND k NOT IN (SELECT {column} FROM {dimension}) GROUP BY k"""


_STORED_CODES = """SELECT list(code) FROM (SELECT 't' || id_modalidade AS code FROM dim_modalidades
    UNION ALL SELECT 's' || id_situacao FROM dim_situacoes)"""

GOLD_LOAD = f"""
WITH RECURSIVE
pending AS (SELECT * FROM contratos_silver ANTI JOIN fato_contratos USING (ano_mes_coleta)),
{_recursive_monthly_load("pending", _STORED_CODES)},
agencies AS ({_new_key_first_months("orgao_entidade_id", 50, "dim_orgaos")}),
suppliers AS ({_new_key_first_months("cnpj_contratada", 14, "dim_fornecedores")})
SELECT ano_mes_coleta,
       CASE WHEN accepted THEN 'loaded' WHEN NOT accepted THEN 'rejected'
            ELSE 'skipped' END AS outcome,
       n AS rows_read, if(accepted, n - n_under_cap, 0) AS rows_over_cap,
       if(accepted, n_under_cap, 0) AS rows_inserted,
       (SELECT count(*) FROM agencies WHERE first_month = ano_mes_coleta) AS new_agencies,
       (SELECT count(*) FROM suppliers WHERE first_month = ano_mes_coleta) AS new_suppliers
FROM (
    SELECT ano_mes_coleta, count(*) AS n, count(*) FILTER ({UNDER_CAP}) AS n_under_cap
    FROM contratos_silver GROUP BY ALL
) LEFT JOIN walk USING (ano_mes_coleta)
"""


def _cast_money(column: str) -> str:
    return (
        f"if(abs({column}) < 1e16, TRY_CAST({column}::VARCHAR AS DECIMAL(18, 2)), NULL)"
    )


def _cast_date(column: str) -> str:
    return f"if(year({column}) BETWEEN 2000 AND 2100, {column}::DATE, NULL)"


MEDALLION_RUN = f"""
WITH RECURSIVE
pending AS (SELECT *, row_number() OVER (ORDER BY pagina, posicao) AS ordem FROM ({SILVER_BUILD})),
{_recursive_monthly_load("pending", "NULL")}
SELECT year({_cast_date("data_assinatura")})::INT AS ano, count(*) AS total_contratos,
       sum(amount)::DECIMAL(28, 2) AS valor_total,
       {ratio("sum(amount)", "count(*)", 2)} AS ticket_medio,
       count(DISTINCT {text_or_null("cnpj_contratada", 14)}) AS fornecedores_distintos,
       count(DISTINCT {text_or_null("orgao_entidade_id", 50)}) AS orgaos_distintos
FROM (SELECT *, {_cast_money("valor_global")} AS amount FROM inserted)
WHERE amount > 0 GROUP BY 1
"""

API_TO_WAREHOUSE = f"""
WITH {API_MONTHS_CTES},
paginas_brutas AS (
    SELECT row_number() OVER (ORDER BY fonte, pages.pagina) AS pagina, ano_mes,
           to_json(records)::VARCHAR AS conteudo
    FROM pages WHERE answered = n
)
SELECT * FROM ({MEDALLION_RUN})
"""

DIM_CALENDAR_EXTEND = f"""
SELECT id_data, day(id_data)::SMALLINT AS dia, month(id_data)::SMALLINT AS mes,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][month(id_data)] AS nome_mes,
       quarter(id_data)::SMALLINT AS trimestre, if(month(id_data) <= 6, 1, 2)::SMALLINT AS semestre,
       year(id_data)::SMALLINT AS ano, isodow(id_data) >= 6 AS is_fim_semana
FROM (
    {_CALENDAR_DAYS}
    UNION
    SELECT unnest([data_assinatura, data_vigencia_inicio, data_vigencia_fim, data_publicacao])::DATE
    FROM contratos_silver WHERE {UNDER_CAP}
)
WHERE year(id_data) BETWEEN 2000 AND 2100
"""


def _first_per_key_and_month(key_expr: str, silver: str = "contratos_silver") -> str:
    return f"""
    SELECT {key_expr} AS k, * FROM {silver} WHERE {UNDER_CAP} AND k IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY k, ano_mes_coleta ORDER BY ordem) = 1"""


_LATEST_MONTH = (
    "QUALIFY row_number() OVER (PARTITION BY k ORDER BY ano_mes_coleta DESC) = 1"
)


def _upsert_sql(dimension: str, key_column: str, source_query: str) -> str:
    return f"""
    WITH incoming AS ({source_query}),
    different AS (SELECT * FROM incoming EXCEPT SELECT * FROM {dimension})
    SELECT *, 'unchanged' AS change FROM {dimension}
    WHERE {key_column} NOT IN (SELECT k FROM different)
    UNION ALL
    SELECT *, if(k IN (SELECT {key_column} FROM {dimension}), 'updated', 'inserted') FROM different
    """


def _latest_code_labels(code: str, name: str) -> str:
    return f"""SELECT k, {text_or_null(name, 100)} AS label FROM ({_first_per_key_and_month(code)})
    WHERE label IS NOT NULL {_LATEST_MONTH}"""


DIM_CONTRACT_TYPE_UPSERT = _upsert_sql(
    "dim_modalidades",
    "id_modalidade",
    _latest_code_labels("modalidade_id", "modalidade_nome"),
)

DIM_STATUS_UPSERT = _upsert_sql(
    "dim_situacoes",
    "id_situacao",
    _latest_code_labels("situacao_contrato_id", "situacao_contrato_nome"),
)

DIM_AGENCY_UPSERT = _upsert_sql(
    "dim_orgaos",
    "orgao_entidade_id",
    f"""SELECT k, {text_or_null("orgao_entidade_nome", 255)}, {text_or_null("codigo_unidade", 50)},
               {text_or_null("nome_unidade", 255)}
        FROM ({_first_per_key_and_month(text_or_null("orgao_entidade_id", 50))}) {_LATEST_MONTH}""",
)

_SUPPLIER_MONTHS = _first_per_key_and_month(text_or_null("cnpj_contratada", 14))

DIM_SUPPLIER_UPSERT = _upsert_sql(
    "dim_fornecedores",
    "cnpj_contratada",
    f"""SELECT k, {text_or_null("s.nome_contratada", 255)},
               {text_or_null("nome_razao_social_fornecedor", 255)},
               if(d.cnpj_contratada IS NOT NULL, d.ni_fornecedor,
                  first({text_or_null("s.ni_fornecedor", 20)})
                      OVER (PARTITION BY k ORDER BY ano_mes_coleta))
        FROM ({_SUPPLIER_MONTHS}) s LEFT JOIN dim_fornecedores d ON d.cnpj_contratada = k
        {_LATEST_MONTH}""",
)

SUPPLIER_NAME_HISTORY = f"""
WITH starts AS (
    SELECT k, ano_mes_coleta, label
    FROM (SELECT *, {text_or_null("nome_contratada", 255)} AS label FROM ({_SUPPLIER_MONTHS}))
    WINDOW w AS (PARTITION BY k ORDER BY ano_mes_coleta)
    QUALIFY row_number() OVER w = 1 OR label IS DISTINCT FROM lag(label) OVER w
)
SELECT k AS cnpj_contratada, (row_number() OVER w)::INT AS versao, label AS nome_contratada,
       ano_mes_coleta AS mes_inicio, lead(ano_mes_coleta) OVER w AS mes_fim,
       mes_fim IS NULL AS atual
FROM starts WINDOW w AS (PARTITION BY k ORDER BY ano_mes_coleta)
"""


def _facts_sql(silver: str, last_id: str) -> str:
    return f"""
    SELECT {last_id} + row_number() OVER (ORDER BY s.ano_mes_coleta, ordem) AS id_contrato,
           {text_or_null("id", 100)} AS id_contrato_origem,
           {text_or_null("numero_contrato", 100)} AS numero_contrato,
           {text_or_null("processo", 100)} AS processo,
           nullif(categoria_processo_id, 0) AS categoria_processo_id,
           {text_or_null("categoria_processo_nome", 100)} AS categoria_processo,
           {text_or_null("orgao_entidade_id", 50)} AS orgao_entidade_id,
           {text_or_null("cnpj_contratada", 14)} AS cnpj_contratada,
           nullif(modalidade_id, 0) AS id_modalidade,
           nullif(situacao_contrato_id, 0) AS id_situacao,
           {_cast_date("data_assinatura")} AS data_assinatura,
           {_cast_date("data_vigencia_inicio")} AS data_vigencia_inicio,
           {_cast_date("data_vigencia_fim")} AS data_vigencia_fim,
           {_cast_date("data_publicacao")} AS data_publicacao,
           {_cast_money("valor_inicial")} AS valor_inicial,
           {_cast_money("valor_global")} AS valor_global,
           {_cast_money("valor_parcelas")} AS valor_parcelas,
           {text_or_null("ano_mes_coleta", 6)} AS ano_mes_coleta,
           TIMESTAMP '2026-03-21' AS data_carga, 'carga_mensal' AS usuario_ingestao
    FROM (SELECT * FROM {silver} WHERE {UNDER_CAP}) s
    """


FACT_CONTRACTS = _facts_sql("contratos_silver", "0")

INCREMENTAL_FACT = _facts_sql(
    "contratos_silver ANTI JOIN fato_contratos USING (ano_mes_coleta)",
    "(SELECT coalesce(max(id_contrato), 0) FROM fato_contratos)",
)

_REFRESH_CTES = f"""
WITH RECURSIVE
before AS (
    SELECT ano_mes_coleta, former, cleaned,
           CASE WHEN cleaned IS NULL OR cleaned <= loaded THEN 'kept'
                WHEN former > 0 AND ano_mes_coleta < '202509' THEN 'frozen' END AS left_alone
    FROM (SELECT ano_mes_coleta, max(data_coleta) AS cleaned FROM silver_revisto GROUP BY ALL)
    FULL JOIN (
        SELECT ano_mes_coleta, max(data_carga) AS loaded, count(*) AS former
        FROM fato_contratos WHERE ano_mes_coleta IS NOT NULL GROUP BY ALL
    ) USING (ano_mes_coleta)
),
pending AS (
    SELECT * FROM silver_revisto
    WHERE ano_mes_coleta IN (SELECT ano_mes_coleta FROM before WHERE left_alone IS NULL)
),
{_recursive_monthly_load("pending", _STORED_CODES)},
facts AS (
    SELECT * FROM fato_contratos ANTI JOIN (FROM walk WHERE accepted) USING (ano_mes_coleta)
    UNION ALL BY NAME {_facts_sql("inserted", "0")}
)"""

GOLD_LATE_REFRESH = f"""{_REFRESH_CTES},
agencies AS ({_new_key_first_months("orgao_entidade_id", 50, "dim_orgaos")}),
suppliers AS ({_new_key_first_months("cnpj_contratada", 14, "dim_fornecedores")})
SELECT ano_mes_coleta,
       coalesce(left_alone, CASE WHEN NOT accepted THEN 'rejected' WHEN former > 0 THEN 'refreshed'
                                 ELSE 'loaded' END) AS outcome,
       if(accepted, coalesce(former, 0), 0) AS rows_removed, coalesce(added, 0) AS rows_inserted,
       (SELECT count(*) FROM agencies WHERE first_month = ano_mes_coleta) AS new_agencies,
       (SELECT count(*) FROM suppliers WHERE first_month = ano_mes_coleta) AS new_suppliers,
       coalesce(n, 0) AS n_contratos, coalesce(total, 0)::DECIMAL(28, 2) AS valor_total
FROM before
LEFT JOIN walk USING (ano_mes_coleta)
LEFT JOIN (SELECT ano_mes_coleta, count(*) AS added FROM inserted GROUP BY 1) USING (ano_mes_coleta)
LEFT JOIN (
    SELECT ano_mes_coleta, count(*) AS n, sum(valor_global) AS total FROM facts GROUP BY ALL
) USING (ano_mes_coleta)
"""


def _refreshed_names(
    dimension: str, columns: str, key_expr: str, name_expr: str, predicate: str
) -> str:
    """Build a subquery for a dimension's keys and names after a refresh.

    Each key takes its name from the latest loaded month whose first row for that key satisfies
    ``predicate``.
    """
    return f"""(
    WITH incoming AS (
        SELECT k, {name_expr} AS label FROM ({_first_per_key_and_month(key_expr, "inserted")})
        WHERE {predicate} {_LATEST_MONTH}
    )
    SELECT {columns} FROM {dimension} WHERE {columns.split(",")[0]} NOT IN (SELECT k FROM incoming)
    UNION ALL FROM incoming)"""


_TYPE_NAMES, _STATUS_NAMES = (
    _refreshed_names(
        table,
        columns,
        f"{prefix}_id",
        text_or_null(f"{prefix}_nome", 100),
        "label > ''",
    )
    for table, columns, prefix in (
        ("dim_modalidades", "id_modalidade, nome_modalidade", "modalidade"),
        ("dim_situacoes", "id_situacao, nome_situacao", "situacao_contrato"),
    )
)
_AGENCY_NAMES, _SUPPLIER_NAMES = (
    _refreshed_names(
        table,
        f"{id_}, {name}",
        text_or_null(id_, max_length),
        text_or_null(source, 255),
        "true",
    )
    for table, id_, max_length, name, source in (
        ("dim_orgaos", "orgao_entidade_id", 50, "nome_orgao", "orgao_entidade_nome"),
        (
            "dim_fornecedores",
            "cnpj_contratada",
            14,
            "nome_contratada",
            "nome_contratada",
        ),
    )
)

STAR_PUBLISH = f"""{_REFRESH_CTES}
SELECT ano_mes_coleta, nome_modalidade, count(*) AS n_contratos,
       sum(valor_global)::DECIMAL(28, 2) AS valor_total,
       count(DISTINCT nome_orgao) AS nomes_orgaos,
       count(DISTINCT nome_contratada) AS nomes_fornecedores,
       count(DISTINCT nome_situacao) AS nomes_situacoes,
       count(*) FILTER (isodow(data_assinatura) >= 6) AS fim_semana
FROM facts
LEFT JOIN {_TYPE_NAMES} USING (id_modalidade)
LEFT JOIN {_STATUS_NAMES} USING (id_situacao)
LEFT JOIN {_AGENCY_NAMES} USING (orgao_entidade_id)
LEFT JOIN {_SUPPLIER_NAMES} USING (cnpj_contratada)
GROUP BY ALL
"""
