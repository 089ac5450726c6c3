"""Reference DuckDB SQL for the analytics queries. DuckDB sorts nulls last."""

from tenderhouse.functions.sql import (
    DELAY,
    REPORTING_YEARS,
    WHITESPACE_PATTERN,
    YEAR,
    ratio,
)

# The fact table left-joined to its dimensions.
DENORMALIZED_FACTS = """(
    SELECT *, coalesce(nome_modalidade, 'Não informado') AS modalidade
    FROM fato_contratos
    LEFT JOIN dim_modalidades USING (id_modalidade)
    LEFT JOIN dim_orgaos USING (orgao_entidade_id)
    LEFT JOIN dim_fornecedores USING (cnpj_contratada)
)"""

SPENDING = f"(SELECT * FROM {DENORMALIZED_FACTS} WHERE valor_global > 0)"

_MEAN = ratio("sum(valor_global)", "count(*)", 2)
_MILLIONS = ratio("sum(valor_global)", 10**6, 2, 20)
_TOTAL = "sum(valor_global)::DECIMAL(28, 2)"
_DISTINCT_PARTY_COUNTS = """count(DISTINCT cnpj_contratada) AS fornecedores_distintos,
       count(DISTINCT orgao_entidade_id) AS orgaos_distintos"""


def total_in_billions(scale: int, total_expr: str = "sum(valor_global)") -> str:
    return ratio(total_expr, 10**9, scale, 16 + scale)


KPI_SUMMARY = f"""
SELECT count(*) AS total_contratos, {total_in_billions(2)} AS valor_total_bilhoes, {_MEAN} AS ticket_medio,
       {_DISTINCT_PARTY_COUNTS}, min(data_assinatura) AS data_inicio, max(data_assinatura) AS data_fim
FROM {SPENDING}
"""

YEARLY_BY_TYPE = f"""
SELECT {YEAR} AS ano, modalidade, count(*) AS qtd_contratos, {total_in_billions(4)} AS valor_bilhoes,
       {_MEAN} AS valor_medio
FROM {SPENDING} WHERE {REPORTING_YEARS} GROUP BY ALL
ORDER BY ano, valor_bilhoes DESC, modalidade
"""

MONTHLY_SEASONALITY = f"""
SELECT {YEAR} AS ano, month(data_assinatura)::INT AS mes, count(*) AS qtd_contratos,
       {_MILLIONS} AS valor_milhoes, {_MEAN} AS valor_medio
FROM {SPENDING} WHERE ano BETWEEN 2021 AND 2025 GROUP BY ALL
ORDER BY ano, mes
"""

ACTIVE_COMMITMENTS = f"""
SELECT {YEAR} AS ano, count(*) AS qtd_total, {total_in_billions(4)} AS valor_bilhoes,
       count(*) FILTER (active) AS contratos_ativos,
       {total_in_billions(4, "sum(if(active, valor_global, 0))")} AS valor_ativo_bilhoes
FROM (SELECT *, data_vigencia_fim > DATE '2026-03-21' AS active FROM {SPENDING})
WHERE data_assinatura IS NOT NULL GROUP BY ALL
ORDER BY ano DESC
"""

TICKET_BY_CATEGORY = f"""
SELECT {YEAR} AS ano, categoria_processo, count(*) AS qtd, {_MEAN} AS ticket_medio,
       {total_in_billions(2)} AS total_bilhoes
FROM {SPENDING} WHERE {REPORTING_YEARS} AND categoria_processo IS NOT NULL GROUP BY ALL
ORDER BY categoria_processo, ano
"""

MEDIAN_BY_TYPE = f"""
SELECT modalidade, count(*) AS qtd_contratos, {_MEAN} AS media,
       median(valor_global::DOUBLE) AS mediana, min(valor_global) AS minimo,
       max(valor_global) AS maximo, {total_in_billions(2)} AS total_bilhoes
FROM {SPENDING} GROUP BY ALL
ORDER BY mediana DESC, modalidade
"""

COMMITMENT_TIMELINE = f"""
SELECT month_end AS data_referencia, count(id_contrato) AS contratos_ativos,
       coalesce({_TOTAL}, 0) AS valor_ativo, count(DISTINCT cnpj_contratada) AS fornecedores_ativos
FROM (
    SELECT last_day(range) AS month_end
    FROM range(DATE '2021-01-01', DATE '2031-01-01', INTERVAL 1 MONTH)
) LEFT JOIN {SPENDING} ON data_assinatura <= month_end AND data_vigencia_fim > month_end
GROUP BY ALL
"""

TOP_AGENCIES = f"""
SELECT orgao_entidade_id, coalesce(nome_orgao, orgao_entidade_id) AS orgao,
       coalesce(nome_unidade, '') AS unidade, count(*) AS qtd_contratos,
       {total_in_billions(4)} AS valor_bilhoes, {_MEAN} AS ticket_medio
FROM {SPENDING} GROUP BY ALL
ORDER BY valor_bilhoes DESC, orgao_entidade_id LIMIT 10
"""

EDUCATION_AGENCIES = f"""
SELECT nome_orgao, count(*) AS qtd_contratos, {_MILLIONS} AS valor_milhoes, {_MEAN} AS valor_medio,
       min(data_assinatura) AS primeiro_contrato, max(data_assinatura) AS ultimo_contrato
FROM {SPENDING}
WHERE regexp_matches(lower(nome_orgao), 'universidade|instituto federal|cefet|centro universitário')
GROUP BY ALL
ORDER BY valor_milhoes DESC, nome_orgao LIMIT 20
"""

ROOT_CONCENTRATION = f"""
SELECT left(orgao_entidade_id, 8) AS cnpj_raiz, nome_orgao, count(*) AS total_contratos,
       {total_in_billions(2)} AS total_bilhoes, count(DISTINCT cnpj_contratada) AS fornecedores_distintos
FROM {SPENDING} WHERE orgao_entidade_id IN (SELECT orgao_entidade_id FROM dim_orgaos) GROUP BY ALL
ORDER BY total_bilhoes DESC, cnpj_raiz, nome_orgao LIMIT 15
"""

SUPPLIER_PARETO = f"""
WITH largest AS (
    SELECT (row_number() OVER (ORDER BY sum(valor_global) DESC, cnpj_contratada))::INT AS rank,
           coalesce(nome_contratada, cnpj_contratada) AS nome, cnpj_contratada, count(*) AS qtd,
           {_MILLIONS} AS valor_milhoes, {_TOTAL} AS total
    FROM {SPENDING} GROUP BY cnpj_contratada, nome_contratada QUALIFY rank <= 20
)
SELECT * EXCLUDE (total),
       {ratio("sum(total) OVER (ORDER BY total DESC) * 100", "sum(total) OVER ()", 2, 5)}
           AS pct_acumulado
FROM largest
ORDER BY rank
"""

SUPPLIER_MARKET_CURVE = f"""
SELECT cnpj_contratada, nome_contratada, row_number() OVER w AS rank, qtd, valor_total,
       100 * (sum(valor_total) OVER w)::DOUBLE / sum(valor_total) OVER () AS pct_acumulado
FROM (
    SELECT cnpj_contratada, nome_contratada, count(*) AS qtd, {_TOTAL} AS valor_total
    FROM {SPENDING} WHERE cnpj_contratada IS NOT NULL GROUP BY ALL
) WINDOW w AS (ORDER BY valor_total DESC, cnpj_contratada)
"""

SUPPLIER_GROUPS = f"""
WITH RECURSIVE companies AS (
    SELECT cnpj_contratada, left(cnpj_contratada, 8) AS root,
           nullif(trim(regexp_replace(upper(nome_contratada), '{WHITESPACE_PATTERN}+', ' ', 'g')), '') AS label
    FROM dim_fornecedores
),
links AS (SELECT DISTINCT a.root, b.root AS other FROM companies a JOIN companies b USING (label)),
reach(root, other) AS (
    SELECT root, root FROM companies
    UNION
    SELECT reach.root, links.other FROM reach JOIN links ON links.root = reach.other
),
members AS (
    SELECT cnpj_contratada, component, count(valor_global) AS n, sum(valor_global) AS total
    FROM companies
    JOIN (SELECT root, min(other) AS component FROM reach GROUP BY ALL) USING (root)
    LEFT JOIN {SPENDING} USING (cnpj_contratada)
    GROUP BY ALL
)
SELECT cnpj_contratada, min(cnpj_contratada) OVER w AS grupo, count(*) OVER w AS n_membros,
       (sum(n) OVER w)::BIGINT AS qtd_grupo,
       coalesce(sum(total) OVER w, 0)::DECIMAL(28, 2) AS valor_grupo
FROM members WINDOW w AS (PARTITION BY component)
"""

AGENCY_TOP_CONTRACTS = f"""
SELECT (row_number() OVER (ORDER BY valor_global DESC, id_contrato))::INT AS ranking, nome_unidade,
       id_contrato_origem, numero_contrato, categoria_processo, modalidade,
       nome_contratada AS fornecedor, data_assinatura, data_vigencia_fim, valor_global
FROM {SPENDING} WHERE contains(lower(nome_orgao), 'universidade de são paulo')
ORDER BY ranking LIMIT 100
"""

SEARCH_AGENCY = f"""
SELECT id_contrato, nome_orgao, nome_unidade, id_contrato_origem, numero_contrato,
       categoria_processo, modalidade, nome_contratada AS fornecedor, data_assinatura, valor_global
FROM {SPENDING} WHERE lower(nome_orgao) LIKE '%sa_de%'
ORDER BY valor_global DESC, id_contrato LIMIT 50
"""

SEARCH_SUPPLIER = f"""
SELECT id_contrato, nome_contratada AS fornecedor, cnpj_contratada, nome_orgao, id_contrato_origem,
       categoria_processo, modalidade, data_assinatura, valor_global
FROM {SPENDING} WHERE lower(nome_contratada) LIKE '%constru%ltda%'
ORDER BY valor_global DESC, id_contrato LIMIT 50
"""

AMENDMENT_VARIATION = f"""
SELECT {YEAR} AS ano, modalidade, count(*) AS total,
       count(*) FILTER (valor_inicial > 0 AND valor_global > valor_inicial) AS com_aditivo,
       (sign(sum(change)) * ((abs(sum(change)) // count(change) + 5000000000500) // 10000000000000)
        * 0.01)::DECIMAL(28, 2) AS variacao_media_pct
FROM (
    -- In units of 1e-15 percent, because DuckDB divides decimals as doubles.
    SELECT *, ((valor_global - valor_inicial)::DECIMAL(38, 2) * 10000000000000000000)::HUGEINT
              // if(valor_inicial > 0, valor_inicial::DECIMAL(38, 2) * 100, NULL)::HUGEINT AS change
    FROM {SPENDING}
)
WHERE data_assinatura IS NOT NULL GROUP BY ALL
ORDER BY ano, com_aditivo DESC, modalidade
"""

PUBLICATION_DELAY = f"""
SELECT ano, count(*) AS total, {ratio("sum(waited)", "count(*)", 1, 10)} AS delay_medio,
       max(waited)::INT AS delay_maximo, count(*) FILTER (waited > 20) AS publicacao_tardia
FROM (SELECT {YEAR} AS ano, {DELAY} AS waited FROM fato_contratos WHERE {REPORTING_YEARS})
WHERE waited >= 0 GROUP BY ALL
ORDER BY ano
"""

CONTRACT_SPLITTING = f"""
SELECT cnpj_contratada, nome_contratada, nome_orgao, ano_mes_coleta AS ano_mes,
       count(*) AS qtd_contratos_mes, {_TOTAL} AS valor_total_mes
FROM {SPENDING} WHERE cnpj_contratada IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
ORDER BY qtd_contratos_mes DESC, cnpj_contratada, nome_orgao, ano_mes LIMIT 50
"""

SPLITTING_ROLLING_WINDOW = """
WITH contracts AS (
    SELECT orgao_entidade_id, cnpj_contratada, data_assinatura, valor_global FROM fato_contratos
    WHERE valor_global > 0 AND orgao_entidade_id IS NOT NULL AND cnpj_contratada IS NOT NULL
      AND data_assinatura IS NOT NULL
    QUALIFY id_contrato_origem IS NULL
         OR id_contrato = max(id_contrato) OVER (PARTITION BY id_contrato_origem)
)
SELECT orgao_entidade_id, cnpj_contratada, inicio, max(data_assinatura) AS fim,
       count(*) AS qtd_contratos, sum(valor_global)::DECIMAL(28, 2) AS valor_total
FROM (SELECT DISTINCT orgao_entidade_id, cnpj_contratada, data_assinatura AS inicio FROM contracts)
JOIN contracts USING (orgao_entidade_id, cnpj_contratada)
WHERE data_assinatura BETWEEN inicio AND inicio + 29
GROUP BY orgao_entidade_id, cnpj_contratada, inicio HAVING count(*) >= 5
QUALIFY row_number() OVER (
    PARTITION BY orgao_entidade_id, cnpj_contratada ORDER BY count(*) DESC, inicio
) = 1
"""

REPUBLISHED_CONTRACTS = """
SELECT id_contrato_origem, count(*) AS n_linhas, count(DISTINCT ano_mes_coleta) AS n_meses,
       min(ano_mes_coleta) AS primeiro_mes, max(ano_mes_coleta) AS ultimo_mes,
       first(valor_global ORDER BY age DESC) AS primeiro_valor,
       first(valor_global ORDER BY age) AS ultimo_valor,
       first(id_contrato ORDER BY age) AS ultimo_id_contrato,
       coalesce(sum(valor_global) FILTER (age > 1), 0)::DECIMAL(28, 2) AS valor_repetido
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id_contrato_origem ORDER BY ano_mes_coleta DESC, id_contrato DESC
    ) AS age
    FROM fato_contratos WHERE id_contrato_origem IS NOT NULL AND ano_mes_coleta IS NOT NULL
)
GROUP BY ALL HAVING n_meses > 1
"""

AGENCY_SCORECARD = f"""
WITH facts AS (SELECT * FROM {SPENDING} WHERE orgao_entidade_id IS NOT NULL),
split AS (
    SELECT orgao_entidade_id AS agency FROM facts
    WHERE cnpj_contratada IS NOT NULL AND ano_mes_coleta IS NOT NULL
    GROUP BY orgao_entidade_id, cnpj_contratada, ano_mes_coleta HAVING count(*) >= 5
),
largest AS (
    SELECT orgao_entidade_id, cnpj_contratada AS maior_fornecedor, sum(valor_global) AS its_total
    FROM facts WHERE cnpj_contratada IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY orgao_entidade_id ORDER BY its_total DESC, cnpj_contratada
    ) = 1
)
SELECT orgao_entidade_id, nome_orgao, count(*) AS n_contratos, {_TOTAL} AS valor_total,
       count(*) FILTER ({DELAY} > 20) AS publicacao_tardia,
       count(*) FILTER (valor_inicial > 0 AND valor_global > valor_inicial) AS com_aditivo,
       (SELECT count(*) FROM split WHERE agency = orgao_entidade_id) AS grupos_fracionados,
       count(DISTINCT cnpj_contratada) AS fornecedores_distintos, maior_fornecedor,
       100 * its_total::DOUBLE / sum(valor_global) AS maior_fornecedor_pct
FROM facts LEFT JOIN largest USING (orgao_entidade_id)
GROUP BY orgao_entidade_id, nome_orgao, maior_fornecedor, its_total
"""

NAMED_METRICS = f"""
SELECT {YEAR} AS ano, modalidade, count(*) AS total_contratos, {_TOTAL} AS valor_global_sum,
       avg(valor_global) AS valor_global_avg, median(valor_global::DOUBLE) AS valor_global_median,
       {_DISTINCT_PARTY_COUNTS}
FROM {DENORMALIZED_FACTS} GROUP BY ALL
"""

STAR_ADHOC_SQL = f"""
SELECT {YEAR} AS ano, quarter(data_assinatura)::INT AS trimestre,
       isodow(data_assinatura) >= 6 AS is_fim_semana, modalidade, count(*) AS n_contratos,
       {_TOTAL} AS valor_total, count(DISTINCT nome_orgao) AS nomes_orgaos,
       count(DISTINCT nome_contratada) AS nomes_fornecedores
FROM {DENORMALIZED_FACTS} WHERE data_assinatura IS NOT NULL GROUP BY ALL
"""
