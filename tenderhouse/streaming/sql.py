"""DuckDB reference queries for each streaming job's output after all input is processed."""

from tenderhouse.functions.sql import RECORD_ID, UNDER_CAP, number, text_or_null
from tenderhouse.plans.sql import SILVER_BUILD
from tenderhouse.quality.sql import feed_values, core_rules_sql

STREAM_REFRESH = f"""
SELECT pagina, posicao, ano_mes_coleta, id, orgao_entidade_id, valor_global FROM ({SILVER_BUILD})
"""

STREAM_VALIDATION = f"""
WITH records AS (SELECT DISTINCT * FROM contratos_brutos)
SELECT recebido_em::DATE AS dia, count(DISTINCT ordem) AS n_records,
       count(*) FILTER (bad AND rule = 'id_not_null') AS id_null,
       count(*) FILTER (bad AND rule = 'cnpj_format') AS bad_cnpj,
       count(*) FILTER (bad AND rule = 'valor_global_range') AS bad_valor,
       count(*) FILTER (bad AND rule = 'tipo_pessoa_set') AS bad_tipo_pessoa,
       count(*) FILTER (bad AND rule = 'ano_contrato_range') AS bad_ano,
       count(DISTINCT ordem) FILTER (bad) AS bad_records
FROM ({core_rules_sql(feed_values("records"), "1", 2e10, "1")}) GROUP BY ALL
"""

STREAM_SPLITTING_ALERTS = f"""
SELECT orgao_entidade_id, cnpj_contratada, ano_mes, count(*) AS qtd_contratos,
       list(first_seen ORDER BY first_seen)[5] AS alerta_em
FROM (
    SELECT {text_or_null("orgao_entidade.cnpj")} AS orgao_entidade_id,
           {text_or_null("ni_fornecedor")} AS cnpj_contratada, ano_mes, {text_or_null(RECORD_ID)} AS id,
           min(recebido_em) AS first_seen
    FROM (SELECT *, {number("valor_global")} AS amount FROM contratos_brutos)
    WHERE tipo_pessoa = 'PJ' AND amount > 0 AND amount <= 1e10 GROUP BY ALL
)
WHERE orgao_entidade_id IS NOT NULL AND cnpj_contratada IS NOT NULL AND id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 5
"""

STREAM_AGENCY_UPSERT = f"""
SELECT agency AS orgao_entidade_id,
       first({text_or_null("orgao_entidade_nome", 255)} ORDER BY ano_mes_coleta DESC, ordem)
           AS nome_orgao,
       first({text_or_null("nome_unidade", 255)} ORDER BY ano_mes_coleta DESC, ordem) AS nome_unidade,
       max(ano_mes_coleta) AS ultimo_mes, count(spent) AS qtd_contratos,
       coalesce(fsum(spent), 0) AS valor_total
FROM (
    SELECT *, {text_or_null("orgao_entidade_id", 50)} AS agency,
           if(valor_global > 0 AND NOT isnan(valor_global), valor_global, NULL) AS spent
    FROM contratos_silver WHERE {UNDER_CAP}
)
WHERE agency IS NOT NULL GROUP BY agency
"""
