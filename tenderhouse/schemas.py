"""Explicit schemas for every layer. The library never infers a schema from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
SHORT = ShortType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# A raw contract record from the source. All leaf fields are strings until parsed during cleaning.
RECORD_SCHEMA = columns(
    numero_controle=TEXT,
    numero_controle_compra=TEXT,
    numero_contrato_empenho=TEXT,
    ano_contrato=TEXT,
    processo=TEXT,
    objeto_contrato=TEXT,
    orgao_entidade=columns(cnpj=TEXT, razao_social=TEXT, esfera_id=TEXT),
    unidade_orgao=columns(codigo_unidade=TEXT, nome_unidade=TEXT, uf_sigla=TEXT),
    tipo_contrato=columns(id=TEXT, nome=TEXT),
    categoria_processo=columns(id=TEXT, nome=TEXT),
    tipo_pessoa=TEXT,
    ni_fornecedor=TEXT,
    nome_razao_social_fornecedor=TEXT,
    valor_inicial=TEXT,
    valor_global=TEXT,
    valor_parcela=TEXT,
    valor_parcelas=TEXT,
    data_assinatura=TEXT,
    data_vigencia_inicio=TEXT,
    data_vigencia_fim=TEXT,
    data_publicacao=TEXT,
    situacao_contrato_id=TEXT,
    situacao_contrato_nome=TEXT,
)

API_RESPONSE_SCHEMA = columns(
    fonte=LONG, ano_mes=TEXT, pagina=LONG, tentativa=LONG, http_status=INT, corpo=TEXT
)

MANIFEST_SCHEMA = columns(
    fonte=LONG,
    ano_mes=TEXT,
    status=TEXT,
    total_paginas=LONG,
    total_registros=LONG,
    paginas_vazias=LONG,
    data_coleta=TEXT,
)

PAGE_SCHEMA = columns(pagina=LONG, ano_mes=TEXT, gravado_em=TIMESTAMP, conteudo=TEXT)

RECORD_FEED_SCHEMA = StructType(
    [*columns(ordem=LONG, ano_mes=TEXT, recebido_em=TIMESTAMP), *RECORD_SCHEMA]
)

SILVER_SCHEMA = columns(
    id=TEXT,
    orgao_entidade_id=TEXT,
    orgao_entidade_nome=TEXT,
    objeto_contrato=TEXT,
    numero_contrato=TEXT,
    processo=TEXT,
    categoria_processo_id=LONG,
    categoria_processo_nome=TEXT,
    cnpj_contratada=TEXT,
    nome_contratada=TEXT,
    valor_inicial=DOUBLE,
    valor_global=DOUBLE,
    valor_parcelas=DOUBLE,
    data_assinatura=TIMESTAMP,
    data_vigencia_inicio=TIMESTAMP,
    data_vigencia_fim=TIMESTAMP,
    situacao_contrato_id=LONG,
    situacao_contrato_nome=TEXT,
    data_publicacao=TIMESTAMP,
    ni_fornecedor=TEXT,
    nome_razao_social_fornecedor=TEXT,
    codigo_unidade=TEXT,
    nome_unidade=TEXT,
    modalidade_id=LONG,
    modalidade_nome=TEXT,
    ano_mes_coleta=TEXT,
    data_coleta=TIMESTAMP,
)

FACT_SCHEMA = columns(
    id_contrato=LONG,
    id_contrato_origem=TEXT,
    numero_contrato=TEXT,
    processo=TEXT,
    categoria_processo_id=LONG,
    categoria_processo=TEXT,
    orgao_entidade_id=TEXT,
    cnpj_contratada=TEXT,
    id_modalidade=LONG,
    id_situacao=LONG,
    data_assinatura=DATE,
    data_vigencia_inicio=DATE,
    data_vigencia_fim=DATE,
    data_publicacao=DATE,
    valor_inicial=MONEY,
    valor_global=MONEY,
    valor_parcelas=MONEY,
    ano_mes_coleta=TEXT,
    data_carga=TIMESTAMP,
    usuario_ingestao=TEXT,
)

# The six tables of the star schema. The first column of each is its primary key.
STAR_SCHEMAS = {
    "fato_contratos": FACT_SCHEMA,
    "dim_orgaos": columns(
        orgao_entidade_id=TEXT, nome_orgao=TEXT, codigo_unidade=TEXT, nome_unidade=TEXT
    ),
    "dim_fornecedores": columns(
        cnpj_contratada=TEXT,
        nome_contratada=TEXT,
        nome_razao_social=TEXT,
        ni_fornecedor=TEXT,
    ),
    "dim_modalidades": columns(id_modalidade=LONG, nome_modalidade=TEXT),
    "dim_situacoes": columns(id_situacao=LONG, nome_situacao=TEXT),
    "dim_tempo": columns(
        id_data=DATE,
        dia=SHORT,
        mes=SHORT,
        nome_mes=TEXT,
        trimestre=SHORT,
        semestre=SHORT,
        ano=SHORT,
        is_fim_semana=BooleanType(),
    ),
}

TABLE_SCHEMAS = {
    "api_respostas": API_RESPONSE_SCHEMA,
    "manifestos": MANIFEST_SCHEMA,
    "paginas_brutas": PAGE_SCHEMA,
    "contratos_brutos": RECORD_FEED_SCHEMA,
    "contratos_silver": StructType([*columns(ordem=LONG), *SILVER_SCHEMA]),
    "silver_revisto": StructType([*columns(ordem=LONG), *SILVER_SCHEMA]),
    "fornecedores_digitados": columns(
        ordem=LONG, ni_fornecedor=TEXT, nome_contratada=TEXT
    ),
    **STAR_SCHEMAS,
}

# Columns shared by the silver and fact tables.
MONTH_COLUMN = "ano_mes_coleta"
AMOUNT_COLUMNS = ("valor_inicial", "valor_global", "valor_parcelas")
DATE_COLUMNS = (
    "data_assinatura",
    "data_vigencia_inicio",
    "data_vigencia_fim",
    "data_publicacao",
)
