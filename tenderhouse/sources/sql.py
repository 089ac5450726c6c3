"""DuckDB SQL equivalents of the source queries."""

# CTEs for each page's response and each month's expected and fetched page counts.
API_MONTHS_CTES = """
answers AS (
    SELECT fonte, ano_mes, pagina, corpo,
           CASE WHEN json_valid(corpo) THEN if(json_type(corpo) = 'OBJECT', corpo, NULL) END AS doc
    FROM api_respostas
    WHERE http_status BETWEEN 200 AND 299 AND tentativa <= 5
    QUALIFY row_number() OVER (PARTITION BY fonte, ano_mes, pagina ORDER BY tentativa) = 1
),
heads AS (
    SELECT fonte, ano_mes, corpo AS head, doc IS NOT NULL AS is_object,
           coalesce(TRY_CAST(json_extract_string(doc, '$.totalPaginas') AS BIGINT), 0) AS n,
           coalesce(TRY_CAST(json_extract_string(doc, '$.totalRegistros') AS BIGINT), 0)
               AS announced
    FROM answers WHERE pagina = 1
),
pages AS (
    SELECT fonte, ano_mes, pagina, n, coalesce(json_extract(doc, '$.data[*]'), []) AS records,
           count(*) OVER (PARTITION BY fonte, ano_mes) AS answered
    FROM answers JOIN heads USING (fonte, ano_mes)
    WHERE pagina BETWEEN 1 AND n
)"""

SOURCE_PAGED_API = f"""
WITH {API_MONTHS_CTES}
SELECT fonte, ano_mes, pagina, posicao,
       json_extract_string(r, '$.numeroControle') AS numero_controle,
       json_extract_string(r, '$.orgaoEntidade.cnpj') AS orgao_cnpj,
       json_extract_string(r, '$.dataPublicacao') AS data_publicacao,
       r::VARCHAR AS registro
FROM (
    SELECT fonte, ano_mes, pagina, (generate_subscripts(records, 1) - 1)::INT AS posicao,
           unnest(records) AS r
    FROM pages WHERE answered = n
)
"""

JDBC_ROUNDTRIP = """
SELECT ano_mes_coleta, count(*) AS n_contratos, sum(valor_global)::DECIMAL(28, 2) AS valor_total,
       count(*) - count(cnpj_contratada) AS sem_fornecedor,
       count(DISTINCT categoria_processo) AS categorias,
       min(data_assinatura) AS primeira_assinatura, max(data_assinatura) AS ultima_assinatura
FROM fato_contratos GROUP BY ALL
"""
