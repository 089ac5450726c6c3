"""Reference DuckDB SQL for the chart queries."""

from tenderhouse.analytics.sql import SPENDING, DENORMALIZED_FACTS, total_in_billions
from tenderhouse.functions.sql import DELAY, PLAUSIBLE_AMOUNT, REPORTING_YEARS, YEAR

_TYPE = "coalesce(nome_modalidade, 'N/I')"
_FEATURED = "lower(nome_orgao) LIKE '%universidade%s%o%paulo%'"
_IN_BOX = "valor_global BETWEEN 10 AND 10000000"
_IN_DELAY_RANGE = f"{REPORTING_YEARS} AND {DELAY} BETWEEN 0 AND 180"
_DELAYS = f"(SELECT {YEAR} AS ano, {DELAY}::INT AS d FROM fato_contratos WHERE {_IN_DELAY_RANGE})"
_BASE = (
    f"(SELECT * FROM contratos_silver WHERE {PLAUSIBLE_AMOUNT} AND {REPORTING_YEARS})"
)


def _quartiles(value_col: str) -> str:
    return f"""quantile_cont({value_col}, 0.25) OVER w AS q1,
        quantile_cont({value_col}, 0.5) OVER w AS mediana,
        quantile_cont({value_col}, 0.75) OVER w AS q3"""


def _boxplot_stats(source_query: str, group_col: str, extra_aggs: str = "") -> str:
    return f"""
    SELECT {group_col}, count(*) AS n, q1::DOUBLE AS q1, mediana::DOUBLE AS mediana, q3::DOUBLE AS q3,
           (min(x) FILTER (inside))::DOUBLE AS whisker_low,
           (max(x) FILTER (inside))::DOUBLE AS whisker_high,
           count(*) FILTER (NOT inside) AS outliers {extra_aggs}
    FROM (
        SELECT *, {_quartiles("x")},
               x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM ({source_query}) WINDOW w AS (PARTITION BY {group_col})
    ) GROUP BY ALL
    """


TYPE_YEAR_PIVOT = f"""
WITH cells AS (
    SELECT {YEAR} AS ano, {_TYPE} AS modalidade, {total_in_billions(4)} AS value
    FROM {SPENDING} WHERE {REPORTING_YEARS} GROUP BY 1, 2
)
SELECT ano, modalidade, coalesce(value, 0) AS valor_bi
FROM (SELECT DISTINCT modalidade, unnest((SELECT list(DISTINCT ano) FROM cells)) AS ano FROM cells)
LEFT JOIN cells USING (ano, modalidade)
"""

TOP_AGENCY_NAMES = f"""
SELECT coalesce(nome_orgao, orgao_entidade_id, 'ÓRGÃO N/I') AS orgao, left(orgao, 40) AS label,
       {total_in_billions(2)} AS valor_bi
FROM {SPENDING} GROUP BY orgao
ORDER BY valor_bi DESC, orgao LIMIT 10
"""

SUPPLIER_NAME_PARETO = f"""
SELECT rank, left(label, 30) AS nome, total / 1e6 AS valor_mi,
       100 * (sum(total) OVER (ORDER BY rank))::DOUBLE / sum(total) OVER () AS pct_acum
FROM (
    SELECT coalesce(nome_contratada, cnpj_contratada, 'NÃO IDENTIFICADO') AS label,
           sum(valor_global) AS total, (row_number() OVER (ORDER BY total DESC, label))::INT AS rank
    FROM {SPENDING} GROUP BY label QUALIFY rank <= 15
)
ORDER BY rank
"""

SEASONALITY_ALL = f"""
SELECT {YEAR} AS ano, month(data_assinatura)::INT AS mes, sum(valor_global) / 1e6 AS valor_mi
FROM fato_contratos WHERE {REPORTING_YEARS} GROUP BY ALL
ORDER BY ano, mes
"""

BOX_BY_TYPE = _boxplot_stats(
    f"SELECT {_TYPE} AS modalidade, valor_global::DECIMAL(18, 6) AS x FROM {DENORMALIZED_FACTS} WHERE {_IN_BOX}",
    "modalidade",
)

DELAY_DISTRIBUTION = f"""
SELECT ano, d AS delay, count(*) AS n_contratos, q1, mediana, q3
FROM (SELECT *, {_quartiles("d")} FROM {_DELAYS} WINDOW w AS (PARTITION BY ano)) GROUP BY ALL
"""

DELAY_DENSITY = f"""
WITH years AS (
    SELECT ano, stddev_samp(d) * pow(count(*), -0.2) AS h,
           min(d) - 2 * h AS low, max(d) + 2 * h AS high
    FROM {_DELAYS} GROUP BY ano HAVING count(DISTINCT d) > 1
),
curve AS (
    SELECT ano, ponto::INT AS ponto, low + (high - low) * ponto / 99 AS delay,
           favg(exp(-pow((low + (high - low) * ponto / 99 - d) / h, 2) / 2)
                / h / sqrt(2 * pi())) AS y
    FROM (SELECT *, unnest(range(100)) AS ponto FROM years) JOIN {_DELAYS} USING (ano) GROUP BY ALL
)
SELECT ano, ponto, delay, if(y < 1e-12, 0, y) AS densidade FROM curve
"""

AGENCY_TOP_SUPPLIERS = f"""
SELECT coalesce(nome_contratada, cnpj_contratada, 'N/I') AS fornecedor,
       left(fornecedor, 35) AS label, count(*) AS qtd, sum(valor_global) / 1e6 AS valor_mi
FROM {DENORMALIZED_FACTS} WHERE {_FEATURED} GROUP BY fornecedor
ORDER BY sum(valor_global) DESC, fornecedor LIMIT 10
"""

_YEAR_COLUMNS = ", ".join(
    f"avg(valor_global) FILTER ({YEAR} = {year}) / 1000 AS ano_{year}"
    for year in range(2021, 2027)
)

CATEGORY_YEAR_PIVOT = f"""
SELECT coalesce(left(categoria_processo, 20), 'N/I') AS categoria, {_YEAR_COLUMNS}
FROM fato_contratos WHERE {REPORTING_YEARS} AND valor_global IS NOT NULL GROUP BY ALL
"""

GOLD_CHART_DATASETS = "\nUNION ALL\n".join(
    f"""SELECT '{dataset}' AS dataset, count(*) AS source_rows,
        coalesce(sum(valor_global), 0)::DECIMAL(28, 2) AS source_value FROM {DENORMALIZED_FACTS} WHERE {predicate}"""
    for dataset, predicate in {
        "type_year_pivot": f"valor_global > 0 AND {REPORTING_YEARS}",
        "top_agency_names": "valor_global > 0",
        "supplier_name_pareto": "valor_global > 0",
        "seasonality_all": REPORTING_YEARS,
        "box_by_type": _IN_BOX,
        "delay_distribution": _IN_DELAY_RANGE,
        "agency_top_suppliers": _FEATURED,
        "category_year_pivot": REPORTING_YEARS,
    }.items()
)

LOG_BOX_BY_YEAR = _boxplot_stats(
    f"SELECT {YEAR} AS ano, log10(valor_global) AS x, valor_global FROM {_BASE}",
    "ano",
    ", median(valor_global) AS mediana_valor",
)

LOG_HISTOGRAM = f"""
WITH logs AS (SELECT log10(valor_global) AS x FROM {_BASE}),
span AS (
    SELECT if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS low, max(x) + margin AS high
    FROM logs HAVING count(*) > 0
),
bins AS (
    SELECT bin::INT AS bin, low + (bin - 1) * ((high - low) / 80) AS log_from,
           if(bin = 80, high, low + bin * ((high - low) / 80)) AS log_to
    FROM (SELECT *, unnest(range(1, 81)) AS bin FROM span)
)
SELECT bin, log_from, log_to, count(x) AS n_contratos
FROM bins LEFT JOIN logs ON x >= log_from AND (x < log_to OR bin = 80) GROUP BY ALL
"""

TOP_SUPPLIERS_DUAL = "\nUNION ALL\n".join(
    f"""SELECT '{criterion}' AS criterio,
        (row_number() OVER (ORDER BY {measure} DESC, nome_contratada))::INT AS rank,
        nome_contratada,
        left(nome_contratada, 35) || if(length(nome_contratada) > 35, '…', '') AS label,
        fsum(valor_global) AS valor_total, count(*) AS n_contratos
    FROM {_BASE} WHERE nome_contratada IS NOT NULL GROUP BY nome_contratada QUALIFY rank <= 20"""
    for criterion, measure in {
        "valor": "fsum(valor_global)",
        "quantidade": "count(*)",
    }.items()
)

MONTHLY_SERIES = f"""
SELECT date_trunc('month', data_assinatura)::DATE AS mes_ano, fsum(valor_global) AS valor_total,
       count(*) AS n_contratos
FROM {_BASE} GROUP BY ALL
ORDER BY mes_ano
"""

CORRELATION_MATRIX = f"""
WITH long AS (
    SELECT ordem, unnest(range(5)) AS place,
           unnest(['valor_global', 'log_valor', 'mes', 'trimestre', 'ano']) AS label,
           unnest([valor_global, log10(valor_global), month(data_assinatura),
                   quarter(data_assinatura), year(data_assinatura)]) AS x
    FROM (SELECT * FROM {_BASE} UNION ALL BY NAME SELECT NULL AS ordem)
)
SELECT a.label AS variable_a, b.label AS variable_b,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM long a JOIN long b ON a.ordem IS NOT DISTINCT FROM b.ordem AND a.place > b.place GROUP BY ALL
"""

SILVER_CHART_DATASETS = f"""
SELECT unnest(['log_box_by_year', 'log_histogram', 'top_suppliers_dual', 'monthly_series',
               'correlation_matrix']) AS dataset,
       unnest([count(DISTINCT {YEAR}), if(count(*) > 0, 80, 0),
               2 * least(20, count(DISTINCT nome_contratada)),
               count(DISTINCT date_trunc('month', data_assinatura)), 10]) AS n_rows,
       count(*) AS n_contratos, strftime(min(data_assinatura), '%Y-%m') AS first_month,
       strftime(max(data_assinatura), '%Y-%m') AS last_month
FROM {_BASE}
"""
