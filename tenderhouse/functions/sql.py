"""DuckDB SQL equivalents of the cleaning and money expressions.

Each package has a ``sql`` module with reference SQL for its queries, independent of the Spark
implementation. The tests run both and compare the results. This module holds the shared fragments.
"""

WHITESPACE_PATTERN = r"[\s\x{0B}\x{85}\pZ]"
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
ISO_TIME = r"\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?"

UNDER_CAP = "(valor_global IS NULL OR isnan(valor_global) OR valor_global <= 1e10)"
PLAUSIBLE_AMOUNT = "valor_global BETWEEN 1 AND 10000000000"
REPORTING_YEARS = "year(data_assinatura) BETWEEN 2021 AND 2026"
YEAR = "year(data_assinatura)::INT"
DELAY = "date_diff('day', data_assinatura, data_publicacao)"
RECORD_ID = "coalesce(nullif(numero_controle, ''), numero_controle_compra)"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def text_or_null(text: str, max_length: int | None = None) -> str:
    cleaned = (
        f"nullif(regexp_replace({strip_whitespace(text)}, '^(None|nan|NaN)$', ''), '')"
    )
    return f"left({cleaned}, {max_length})" if max_length else cleaned


def number(text: str) -> str:
    return f"TRY_CAST(regexp_extract({strip_whitespace(text)}, '^{NUMBER_PATTERN}$') AS DOUBLE)"


def timestamp(text: str) -> str:
    value = strip_whitespace(text)
    return f"""CASE WHEN {value} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({value}, '[0-9]{{8}}') THEN try_strptime({value}, '%Y%m%d')
        WHEN regexp_full_match({value}, '{ISO_TIME}') THEN TRY_CAST(left({value}, 23) AS TIMESTAMP)
        END"""


def ratio(numerator: str, denominator: str | int, scale: int, digits: int = 18) -> str:
    """Build SQL that divides two non-negative amounts in integer cents, rounding half up."""
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"(({denominator}) * 100::BIGINT)::HUGEINT"
    unscaled = (
        f"((2 * {dividend} * {10**scale} + {divisor}) // nullif(2 * {divisor}, 0))"
    )
    return f"({unscaled}::DECIMAL(30, 0) * {10**-scale:.{scale}f})::DECIMAL({digits}, {scale})"


def page_records(pages_table: str = "paginas_brutas") -> str:
    """Build SQL that explodes pages into one row per record ``r``.

    Pages that are not valid JSON arrays of objects are skipped.
    """
    return f"""
    SELECT pagina, ano_mes, (generate_subscripts(records, 1) - 1)::INT AS posicao,
           unnest(records) AS r
    FROM (
        SELECT pagina, ano_mes, json_extract(doc, '$[*]') AS records
        FROM (SELECT *, CASE WHEN json_valid(conteudo) THEN conteudo END AS doc FROM {pages_table})
        WHERE list_distinct(json_type(doc, '$[*]')) = ['OBJECT']
    )"""


def key(path: str) -> str:
    """Build SQL that extracts the value at ``path`` from the JSON record ``r`` as a string."""
    return f"json_extract_string(r, '$.{path}')"
