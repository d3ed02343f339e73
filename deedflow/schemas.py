"""Schemas for the delivered sheets and all stored tables."""

from collections.abc import Mapping

# Maps column names to Spark SQL types, in column order.
TableSchema = Mapping[str, str]

# Names of the sheets that hold declarations, such as JAN-2026. The whole name must match.
MONTH_SHEET_PATTERN = "[A-Z]{3}-[0-9]{4}"

# Maps each raw column to its exact header text in a delivered sheet.
FIELD_HEADERS = {
    "sql_cadastro": "N° do Cadastro (SQL)",
    "nome_logradouro": "Nome do Logradouro",
    "numero": "Número",
    "complemento": "Complemento",
    "bairro": "Bairro",
    "referencia": "Referência",
    "cep": "CEP",
    "natureza_transacao": "Natureza de Transação",
    "valor_transacao": "Valor de Transação (declarado pelo contribuinte)",
    "data_transacao": "Data de Transação",
    "valor_venal_referencia": "Valor Venal de Referência",
    "proporcao_transmitida_pct": "Proporção Transmitida (%)",
    "valor_venal_proporcional": "Valor Venal de Referência (proporcional)",
    "base_calculo": "Base de Cálculo adotada",
    "tipo_financiamento": "Tipo de Financiamento",
    "valor_financiado": "Valor Financiado",
    "situacao_sql": "Situação do SQL",
    "area_terreno_m2": "Área do Terreno (m2)",
    "testada_m": "Testada (m)",
    "fracao_ideal": "Fração Ideal",
    "area_construida_m2": "Área Construída (m2)",
    "uso_iptu_codigo": "Uso (IPTU)",
    "uso_iptu_descricao": "Descrição do uso (IPTU)",
    "padrao_iptu_codigo": "Padrão (IPTU)",
    "padrao_iptu_descricao": "Descrição do padrão (IPTU)",
    "acc_iptu": "ACC (IPTU)",
}

# The registry office and registration number can identify the owner, so they are never stored.
PRIVATE_HEADERS = {
    "cartorio_de_registro": "Cartório de Registro",
    "matricula_do_imovel": "Matrícula do Imóvel",
}

WORKBOOK_FILES: TableSchema = {
    "file_id": "bigint",
    "file_name": "string",
    "delivered_at": "timestamp",
    "content": "binary",
}

DELIVERED_SHEETS: TableSchema = {
    "sheet_id": "bigint",
    "file_name": "string",
    "delivered_at": "timestamp",
    "sheet_name": "string",
    "headers": "array<string>",
}

SHEET_ROWS: TableSchema = {
    "sheet_id": "bigint",
    "row_no": "bigint",
    "cells": "array<string>",
}

FILE_LINES: TableSchema = {"line_no": "bigint", "line_text": "string"}

RAW: TableSchema = {
    **dict.fromkeys(FIELD_HEADERS, "string"),
    "source_sheet": "string",
    "ingested_at": "timestamp",
}

POSTAL: TableSchema = dict.fromkeys(
    ["cep", "logradouro", "lado", "bairro", "id_cidade", "id_bairro"], "string"
)

USE_CODES: TableSchema = dict.fromkeys(
    ["uso_codigo", "uso_descricao_canonical", "uso_categoria"], "string"
)

STANDARD_CODES: TableSchema = dict.fromkeys(
    ["padrao_codigo", "padrao_descricao_canonical", "padrao_categoria"], "string"
)

SILVER: TableSchema = {
    "transaction_id": "string",
    "sql_cadastro": "string",
    "nome_logradouro": "string",
    "numero": "string",
    "complemento": "string",
    "bairro_raw": "string",
    "bairro_from_cep": "string",
    "bairro_normalized": "string",
    "referencia": "string",
    "cep": "string",
    "natureza_transacao_codigo": "string",
    "natureza_transacao_descricao": "string",
    "valor_transacao": "decimal(18,2)",
    "data_transacao": "date",
    "month_year": "string",
    "valor_venal_referencia": "decimal(18,2)",
    "proporcao_transmitida_pct": "decimal(5,2)",
    "valor_venal_proporcional": "decimal(18,2)",
    "base_calculo": "decimal(18,2)",
    "tipo_financiamento": "string",
    "valor_financiado": "decimal(18,2)",
    "situacao_sql": "string",
    "area_terreno_m2": "decimal(12,2)",
    "testada_m": "decimal(10,2)",
    "fracao_ideal": "decimal(10,6)",
    "area_construida_m2": "decimal(12,2)",
    "uso_codigo": "string",
    "uso_desc": "string",
    "uso_categoria": "string",
    "padrao_codigo": "string",
    "padrao_desc": "string",
    "padrao_categoria": "string",
    "acc_iptu": "int",
    "price_per_m2": "double",
    "source_sheet": "string",
    "ingested_at": "timestamp",
    "created_at": "timestamp",
}

# Raw string columns that are cast to numeric or date types in silver.
TYPED_FIELDS: TableSchema = {
    field: SILVER[field]
    for field in FIELD_HEADERS
    if SILVER.get(field, "string") != "string"
}

# IDs, addresses and amounts have too many distinct values per file for Parquet dictionary encoding.
HIGH_CARDINALITY_COLUMNS = """
    transaction_id sql_cadastro nome_logradouro numero complemento referencia cep valor_transacao
    valor_venal_referencia valor_venal_proporcional base_calculo valor_financiado area_terreno_m2
    fracao_ideal price_per_m2 neighborhood_month_id price_m2_id
""".split()

MONTHLY: TableSchema = {
    "monthly_summary_id": "string",
    "month_year": "string",
    "transaction_count": "bigint",
    "total_value_brl": "decimal(38,2)",
    "kpi_median_price": "decimal(18,2)",
    "kpi_median_price_per_m2": "double",
    "avg_price_per_m2": "double",
    "created_at": "timestamp",
}

RANKING: TableSchema = {
    "neighborhood_month_id": "string",
    "bairro_normalized": "string",
    "month_year": "string",
    "transaction_count": "bigint",
    "kpi_median_price": "decimal(18,2)",
    "kpi_median_price_per_m2": "double",
    "kpi_mom_price_change_pct": "double",
    "kpi_mom_price_per_m2_change_pct": "double",
    "created_at": "timestamp",
}

SEGMENTS: TableSchema = {
    "price_m2_id": "string",
    "bairro_normalized": "string",
    "uso_desc": "string",
    "month_year": "string",
    "transaction_count": "bigint",
    "kpi_median_price_per_m2": "double",
    "kpi_avg_price_per_m2": "double",
    "created_at": "timestamp",
}

SALE_KEYS: TableSchema = {
    "transaction_id": "string",
    "data_transacao": "date",
    "month_year": "string",
    "valor_transacao": "decimal(18,2)",
    "source_sheet": "string",
}

BUILD_LINEAGE: TableSchema = {
    "table_name": "string",
    "part": "string",
    "edition": "bigint",
}

LAST_LOAD: TableSchema = {"last_ingested": "timestamp", "label": "string"}

REJECTED_FILES: TableSchema = {
    "file_name": "string",
    "file_status": "string",
    "problem": "string",
}

SHEET_HEALTH: TableSchema = {
    "source_sheet": "string",
    "row_count": "bigint",
    "missing_required": "bigint",
    "missing_bairro": "bigint",
    "last_ingested_at": "timestamp",
    "status": "string",
}

CHECK_REPORT: TableSchema = {
    "table_name": "string",
    "check_name": "string",
    "observed": "bigint",
    "status": "string",
}


def to_ddl(schema: TableSchema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
