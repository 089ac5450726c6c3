"""Generate random tables with a high density of edge cases.

All values are synthetic, including the corrupted pages and responses. Low-cardinality columns
produce many ties, duplicate keys and boundary values.
"""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tenderhouse.schemas import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    RECORD_SCHEMA,
    TABLE_SCHEMAS,
)

TYPED_SUPPLIERS_TABLE = "fornecedores_digitados"
MONTHS = [
    *"202101 202212 202301 202506 202508 202509 202601 202603".split(),
    "2024/1",
    "",
]
MISSING_VALUES = [None, "", " ", "\N{NO-BREAK SPACE}\t", "None", " nan ", "NaN"]
IDS = [*MISSING_VALUES, *(f"C-{i}" for i in range(25)), " C-1", "c-1", "x" * 120]
AGENCY_IDS = [
    "11111111000100",
    "11111111000200",
    "22222222000100",
    "3333",
    "44.444.444/0001-00",
]
SUPPLIER_IDS = [
    f"{root * 11111111}000{branch}00" for root in range(1, 8) for branch in (1, 2)
]
NAMES = [
    *MISSING_VALUES,
    "UNIVERSIDADE DE SÃO PAULO",
    "Universidade Federal de Sao\nPaulo",
    "CENTRO UNIVERSITÁRIO cefet",
    "Fundo de Saúde",
    "FUNDO DE SAU\N{COMBINING ACUTE ACCENT}DE",
    "SA\N{ROCKET}DE",
    "Construtora Alfa Ltda",
    " CONSTRUTORA\N{EM SPACE} ALFA LTDA\n",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "\N{ROCKET}" * 300,
    "back\\slash",
]
NUMBER_STRINGS = [
    *MISSING_VALUES,
    *[
        "0",
        "-5",
        "+7.",
        ".5",
        "1.005",
        " 870.5\n",
        "1.5e3",
        "1E10",
        "10000000000.01",
        "2e10",
    ],
    *[
        "1e11",
        "1e12",
        "1,5",
        "1d",
        "0x10",
        "Infinity",
        "1_000",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ],
    *["100"] * 15,
]
CODE_STRINGS = [None, "", "0", "1", "1", "2", " 2 ", "3.9", "1e0", "x"]
DATE_STRINGS = [
    *MISSING_VALUES,
    *[
        "20240115",
        "2024-01-15",
        " 2025-12-31T23:59:59 ",
        "2023-06-01T10:11:12.999999999",
    ],
    *[
        "2021-01-01T00:00:00.5",
        "00000000",
        "2025-02-30",
        "20250230",
        "8406-01-01",
        "1999-12-31",
    ],
    *["2024-1-5", "2024", "2024-01-15T10:11:12Z", "2024-01-15T25:00:00", "today"],
]
DOUBLES = [
    None,
    math.nan,
    0.0,
    -5.0,
    0.5,
    1.0,
    1.005,
    2.675,
    10.0,
    1000.0,
    1e10,
    1e10 + 0.01,
    math.inf,
]
DECIMAL_AMOUNTS = [
    None,
    "0",
    "-5",
    "0.01",
    "1",
    "10",
    "40",
    "40",
    "40",
    "1.01",
    "1.02",
    "10000000",
    "10000000000",
]
TIMESTAMPS = [
    None,
    *[datetime(year, 6, 15) for year in (1, 1999, 2000, 2022, 2024, 2100, 2101, 9999)],
    datetime(2020, 12, 31, 23, 59, 59),
    datetime(2021, 1, 1),
    datetime(2026, 12, 31),
    datetime(2026, 12, 31, 0, 0, 1),
]
DATES = [
    date(2011, 5, 5),
    date(2021, 1, 1),
    date(2024, 1, 31),
    date(2026, 3, 21),
    date(2026, 12, 31),
]
MALFORMED_JSON = [
    None,
    "",
    " \n",
    "null",
    "7",
    '"text"',
    "[",
    "[{}] x",
    "[{}]]",
    "[{'a': 1}]",
    "{} {}",
]


def _generate_raw_record(rng: Random) -> dict:
    choice = rng.choice
    return {
        **{name: choice(NAMES) for name in RECORD_SCHEMA.names},
        **{name: choice(NUMBER_STRINGS) for name in (*AMOUNT_COLUMNS, "valor_parcela")},
        **{name: choice(DATE_STRINGS) for name in DATE_COLUMNS},
        "numero_controle": choice(IDS),
        "numero_controle_compra": choice([None, "", "P-1", "C-2"]),
        "ano_contrato": choice([None, "2019", "2020", " 2026 ", "2026.5", "dois mil"]),
        "orgao_entidade": choice(
            [
                None,
                {"cnpj": choice([*MISSING_VALUES, *AGENCY_IDS, AGENCY_IDS[0] + "\n"])},
            ]
            + [{"cnpj": AGENCY_IDS[0], "razao_social": choice(NAMES)}] * 3
        ),
        "unidade_orgao": choice(
            [None, {"codigo_unidade": "007", "nome_unidade": choice(NAMES)}]
        ),
        "tipo_contrato": choice(
            [None, {"id": choice(CODE_STRINGS), "nome": choice(NAMES[6:])}]
        ),
        "categoria_processo": choice(
            [None, {"id": choice(CODE_STRINGS), "nome": choice(NAMES)}]
        ),
        "tipo_pessoa": choice([None, "PF", "pj", "PJ ", *["PJ"] * 8]),
        "ni_fornecedor": choice(
            [
                None,
                "nan",
                choice(SUPPLIER_IDS),
                f" {SUPPLIER_IDS[0]}",
                *SUPPLIER_IDS[:1] * 4,
            ]
        ),
        "situacao_contrato_id": choice([None] * 20 + ["1"]),
    }


def _to_api_record(fields: dict, rng: Random) -> dict:
    """Convert keys to camelCase, add unknown keys, and randomly omit nulls and unquote numbers."""
    payload = {"extra": [1, {"deep": None}], "VALORGLOBAL": 1}
    for name, value in fields.items():
        first, *rest = name.split("_")
        if isinstance(value, dict):
            value = (
                _to_api_record(value, rng) if rng.random() < 0.95 else "not an object"
            )
        if (
            value in ("0", "-5", "1.005", "1.5e3", "2e10", "3.9", "2020")
            and rng.random() < 0.5
        ):
            value = json.loads(value)
        if value is not None or rng.random() < 0.5:
            payload[first + "".join(map(str.capitalize, rest))] = value
    return payload


def _generate_api_records(rng: Random) -> list[dict]:
    return [
        _to_api_record(_generate_raw_record(rng), rng) for _ in range(rng.randrange(7))
    ]


def _serialize_with_random_corruption(value: object, rng: Random) -> str | None:
    text = json.dumps(
        value, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return rng.choice(
        [text[:-1], rng.choice(MALFORMED_JSON), f"\n {text}\t", *[text] * 7]
    )


def _generate_pages(rng: Random) -> list[dict]:
    invalid_elements = [[None], ["{}"], [[]], *[[]] * 20]
    pages = [
        {
            "pagina": page_number,
            "ano_mes": rng.choice(MONTHS),
            "conteudo": _serialize_with_random_corruption(
                _generate_api_records(rng) + rng.choice(invalid_elements), rng
            ),
        }
        for page_number in rng.sample(range(-20, 20_000), 120)
    ]
    return [
        *pages,
        {"pagina": 30_001, "ano_mes": "202304", "conteudo": '{"data": [{}]}'},
        {"pagina": 30_002, "ano_mes": "202305", "conteudo": '[{"valorGlobal": 2e10}]'},
    ]


def _generate_api_responses(rng: Random) -> list[dict]:
    rows = []
    for source, month in (
        (source, month) for source in range(1, 9) for month in MONTHS
    ):
        totals = {
            "totalPaginas": rng.choice([None, 0, 1, 2, 3, 4]),
            "totalRegistros": 5,
        }
        for page_number, attempt in (
            (n, attempt) for n in (1, 2, 3) for attempt in (1, 2, 5, 6)
        ):
            data = rng.choice(
                [None, ["text", None, 3], *[_generate_api_records(rng)] * 5]
            )
            status = rng.choice([None, 429, 300, 200, 200, 204, 299])
            key = {
                "fonte": source,
                "ano_mes": month,
                "pagina": page_number,
                "tentativa": attempt,
            }
            row = {
                **key,
                "http_status": status,
                "corpo": _serialize_with_random_corruption(
                    {"data": data, **totals}, rng
                ),
            }
            rows += [row] * rng.choice([0, 1, 1, 1, 2])
    return rows


def _generate_manifests(rng: Random) -> list[dict]:
    return [
        {
            "fonte": source,
            "ano_mes": month,
            "status": rng.choice([None, "OK", "ok ", "ok", "ok", "ok"]),
            "total_paginas": rng.choice([None, 0, 2]),
            "total_registros": rng.choice([None, 5]),
        }
        for source in (1, 2, 3, 4, 99)
        for month in rng.sample(MONTHS, 7)
    ]


def _generate_feed_rows(rng: Random) -> list[dict]:
    rows = []
    for sequence_number in rng.sample(range(-50, 10**12), 500):
        month = rng.choice(MONTHS)
        hour_offsets = {"202101": [-30], "202603": [0, 30]}.get(month, [-30, -1, 0, 30])
        received_at = datetime(2026, 2, 1) + timedelta(hours=rng.choice(hour_offsets))
        row = {
            "ordem": sequence_number,
            "ano_mes": month,
            "recebido_em": received_at,
            **_generate_raw_record(rng),
        }
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
    return rng.sample(rows, len(rows))


def _generate_silver_rows(rng: Random) -> list[dict]:
    choice = rng.choice
    text_columns = """orgao_entidade_nome objeto_contrato numero_contrato processo categoria_processo_nome
        nome_contratada nome_razao_social_fornecedor codigo_unidade nome_unidade""".split()
    rows = [
        {
            **{name: choice(NAMES) for name in text_columns},
            **{name: choice(DOUBLES[:-1]) for name in AMOUNT_COLUMNS},
            **{name: choice(TIMESTAMPS) for name in DATE_COLUMNS},
            "ordem": sequence_number,
            "ano_mes_coleta": choice(MONTHS[1:]),
            "id": choice(IDS),
            "valor_global": choice(
                [choice(DOUBLES), round(rng.lognormvariate(7, 2), 2)]
            ),
            "orgao_entidade_id": choice(
                [*MISSING_VALUES, *AGENCY_IDS, f" {AGENCY_IDS[0]}", "9" * 51, "9" * 52]
            ),
            "cnpj_contratada": choice(
                [*MISSING_VALUES, *SUPPLIER_IDS, SUPPLIER_IDS[0] + "99", "123"]
            ),
            "ni_fornecedor": choice([None, "1", "2" * 25]),
            "categoria_processo_id": choice([None, 0, 1, 2, -7]),
            "modalidade_id": choice([None, 0, 1, 2, 8, 9]),
            "modalidade_nome": choice(NAMES[4:] + MISSING_VALUES[:2]),
            "situacao_contrato_id": choice([None, 0, 0, 0, 1, 5]),
            "situacao_contrato_nome": choice(NAMES[5:]),
        }
        for sequence_number in rng.sample(range(-50, 2**62), 400)
    ]
    rows[0].update(ano_mes_coleta="202301", valor_global=5.0, valor_inicial=-1e16)
    return rows


def _generate_fact_rows(rng: Random) -> list[dict]:
    choice = rng.choice

    def offset_date_or_none(base_date: date, day_offsets: list[int]) -> date | None:
        return (
            base_date + timedelta(choice(day_offsets)) if rng.random() < 0.9 else None
        )

    rows = []
    for contract_id in rng.sample(range(-50, 10**9), 700):
        base_date = choice(DATES) + timedelta(choice([0, 0, 0, 1, 29, 30]))
        rows.append(
            {
                **{name: choice(DECIMAL_AMOUNTS) for name in AMOUNT_COLUMNS},
                "id_contrato": contract_id,
                "id_contrato_origem": choice([None, "", f"C-{rng.randrange(200)}"]),
                "valor_global": choice(
                    [choice(DECIMAL_AMOUNTS), f"{rng.lognormvariate(7, 2):.2f}"]
                ),
                "categoria_processo": choice(
                    [None, "", "N/I", "x" * 20 + "a", "x" * 20 + "b"]
                ),
                "categoria_processo_id": choice([None, 1, 2]),
                "orgao_entidade_id": choice(
                    [None, "", "unknown", *AGENCY_IDS, *AGENCY_IDS[:1] * 5]
                ),
                "cnpj_contratada": choice(
                    [None, "", "unknown", *SUPPLIER_IDS, *SUPPLIER_IDS[:1] * 12]
                ),
                "id_modalidade": choice([None, 1, 1, 2, 3, 4, 77]),
                "id_situacao": choice([None, 1, 77]),
                "data_assinatura": offset_date_or_none(base_date, [0]),
                "data_publicacao": offset_date_or_none(
                    base_date, [-1, 0, 20, 21, 180, 181]
                ),
                "data_vigencia_inicio": offset_date_or_none(base_date, [0]),
                "data_vigencia_fim": offset_date_or_none(
                    base_date, [-40, 0, 1, 29, 365, 9000]
                ),
                "ano_mes_coleta": choice([None, "202101", "202212", "202508"]),
            }
        )
    return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    agency_names = [NAMES[7], NAMES[7], NAMES[10], rng.choice(NAMES), None]
    tables = {
        "api_respostas": _generate_api_responses(rng),
        "manifestos": _generate_manifests(rng),
        "paginas_brutas": _generate_pages(rng),
        "contratos_brutos": _generate_feed_rows(rng),
        "contratos_silver": _generate_silver_rows(rng),
        "fato_contratos": _generate_fact_rows(rng),
        "dim_orgaos": [
            {
                "orgao_entidade_id": key,
                "nome_orgao": name,
                "nome_unidade": rng.choice(NAMES),
            }
            for key, name in zip([*AGENCY_IDS[:4], ""], agency_names)
        ],
        "dim_fornecedores": [
            {
                "cnpj_contratada": key,
                "nome_contratada": rng.choice(NAMES + NAMES[13:15] * 2),
            }
            for key in [*SUPPLIER_IDS[:11], "", "1111111"]
        ],
        "dim_modalidades": [
            {"id_modalidade": key, "nome_modalidade": name}
            for key, name in {1: "Contrato", 2: "Contrato", 3: None, 4: "N/I"}.items()
        ],
        "dim_situacoes": [{"id_situacao": 1, "nome_situacao": None}],
    }
    supplier_rows = [
        {name: row[name] for name in TABLE_SCHEMAS[TYPED_SUPPLIERS_TABLE].names}
        for row in _generate_silver_rows(rng)
    ]
    return {
        **tables,
        "silver_revisto": _generate_silver_rows(rng),
        TYPED_SUPPLIERS_TABLE: supplier_rows,
    }
