"""Test data builders. All declarations, names, codes and garbled text are synthetic."""

import itertools
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from deedflow import schemas
from tests.xlsx_writer import build_workbook

LOADED_AT = datetime(2026, 11, 1, 12, 30, tzinfo=UTC)
PRIVATE_SENTINEL = "MADE-UP-PRIVATE-VALUE"
HEADERS = [*schemas.FIELD_HEADERS.values(), *schemas.PRIVATE_HEADERS.values()]

TABLE_SCHEMAS = {
    "raw_transactions": schemas.RAW,
    "workbook_files": schemas.WORKBOOK_FILES,
    "delivered_sheets": schemas.DELIVERED_SHEETS,
    "sheet_rows": schemas.SHEET_ROWS,
    "postal_lookup": schemas.POSTAL,
    "postal_file_lines": schemas.FILE_LINES,
    "use_codes": schemas.USE_CODES,
    "standard_codes": schemas.STANDARD_CODES,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_declaration(**overrides) -> dict:
    """Build a raw row with optional field overrides. The default is a valid sale that passes all checks."""
    return {
        **dict.fromkeys(schemas.RAW),
        "sql_cadastro": "00100200304",
        "nome_logradouro": "R DAS AMOSTRAS",
        "bairro": "Vl Alfa",
        "cep": "1000001",
        "natureza_transacao": "1.Venda",
        "valor_transacao": "300000",
        "data_transacao": "2026-01-15 00:00:00",
        "area_construida_m2": "60",
        "uso_iptu_codigo": "07",
        "padrao_iptu_codigo": "600",
        "source_sheet": "JAN-2026",
        "ingested_at": LOADED_AT,
        **overrides,
    }


def make_cells(row: dict, headers: Sequence[str | None] = HEADERS) -> list:
    """Convert a raw row to cells in header order, filling private columns with a sentinel."""
    values = {header: row[field] for field, header in schemas.FIELD_HEADERS.items()}
    values |= dict.fromkeys(schemas.PRIVATE_HEADERS.values(), PRIVATE_SENTINEL)
    return [values.get(header) for header in headers]


def make_sheet(*prices: object) -> list[list]:
    """Build a sheet with the full header row and one sale per price."""
    return [
        HEADERS,
        *[make_cells(make_declaration(valor_transacao=str(price))) for price in prices],
    ]


def land_workbook(landing_dir: Path, day: int, name: str, sheets: dict) -> None:
    """Write a workbook to the delivery directory for the given day of November 2026."""
    delivery_dir = landing_dir / f"202611{day:02d}T000000"
    delivery_dir.mkdir(parents=True, exist_ok=True)
    (delivery_dir / f"{name}.xlsx").write_bytes(build_workbook(sheets))


def make_arrow_table(
    schema: schemas.TableSchema, rows: Iterable[dict | tuple]
) -> pa.Table:
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in schema.items()}
    )
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: schemas.TableSchema, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(output_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


POSTAL = [
    ("01000001", "Rua A", None, "Vila Alfa"),
    ("01000001", "Rua A", None, "Vila Alfa"),
    ("01000001", "Rua B", None, "vila Aa"),
    ("01000002", None, None, "\u00a0 "),
    ("01000002", None, None, "Jd Béta"),
    ("01000003", None, None, None),
    ("01000004", None, None, "\t"),
    ("1000005", None, None, "Sem Zero"),
    ("01000-00", None, None, "Com Traço"),
    ("00000000", None, None, "Zona Zero"),
]
USES = [("07", "LOTE", "SOLO"), ("120", 'LOJA, TIPO "A"', None), ("121", "UNKNOWN", "")]
STANDARDS = [("600", " Casa\\simples ", "CASA"), ("601", "Torre", None)]

# Edge-case values randomly substituted into each field, in addition to null and ''.
_EDGE_CASE_VALUES = {
    "sql_cadastro": ["a|b", "0"],
    "complemento": ['AP 1, "B"\nfundos', "x" * 3000],
    "natureza_transacao": [
        "1.2.X",
        "08.\v ",
        "Outros",
        " 1.Venda",
        "٣.Venda",
        "4.a\nb",
    ],
    "valor_transacao": [
        "0.004",
        "0.005",
        "-5",
        "1e5",
        " 7.\t",
        "1,5",
        "NaN",
        "١٢",
        "9" * 17,
        ".5",
    ],
    "data_transacao": [
        "2026/2/3",
        "2026-02/03",
        "2026-02-30",
        "46037",
        "0987-01-01T01:02:03.5",
    ],
    "valor_venal_proporcional": ["0", "0.001", "-1", "250000", "300000", "999999.99"],
    "proporcao_transmitida_pct": ["100", "100.005", "-1", "1000"],
    "area_terreno_m2": ["-1", "10"],
    "fracao_ideal": ["4.5e-06", "1/48"],
    "area_construida_m2": ["0", "-4", "3", "0.01", "x"],
    "uso_iptu_codigo": ["7", "120", "121", "999"],
    "uso_iptu_descricao": ["UNKNOWN", "Tipo não identificado", "LOTE", "outro"],
    "padrao_iptu_codigo": ["601", "600.0"],
    "padrao_iptu_descricao": ["b", "B"],
    "acc_iptu": ["1998.5", "1499", "2027", "2031", "3000000000"],
    "cep": ["01000-002", "01.000-003", "1000004", "1000005", "010000011", "😀"],
    "bairro": [
        *[None] * 8,
        *[
            "JD A JD B",
            "vl  alfa  v",
            "VILA ALFAS",
            "VILA ALFAZ",
            "VILA ALFA😀",
            "\uffeeVILA ALFA",
        ],
        *[
            "SAÚDE",
            "Saúde",
            "Sau\u0301de",
            "CHÚ_V",
            "\u00a0PQ\tX\u2003",
            " ",
            "V",
            "A",
            "B",
        ],
        "Jardim Tavimorã",
    ],
}
_SHEETS = [
    "JAN-2026",
    "FEV-2026",
    "DEZ-2025",
    "RET-2026",
    "",
    "007",
    "a/b=c%20ç",
    "JAN-2026\n",
]


def edge_case_declarations(count: int, seed: int) -> list[dict]:
    """Generate raw rows across a few neighborhoods and months, with duplicates and edge-case values."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        row = make_declaration(
            sql_cadastro=str(rng.randrange(20)),
            bairro=rng.choice(["Vl Alfa", "JD TAVIMORA", "Pq Gama"]),
            valor_transacao=f"{rng.randrange(1, 9)}00000.0{rng.randrange(3)}",
            data_transacao=f"2026-0{rng.choice('1234578')}-15",
            source_sheet=rng.choice(_SHEETS),
            ingested_at=LOADED_AT - timedelta(days=rng.choice([0, 35, 70.00002, 70.5])),
        )
        for field, values in _EDGE_CASE_VALUES.items():
            if rng.random() < 0.3:
                row[field] = rng.choice([None, "", *values])
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def edge_case_tables() -> dict[str, list]:
    """Build a small, complete set of input tables covering the edge cases the schemas allow."""
    shuffled_headers = [
        None,
        "Bairro",
        " CEP",
        *reversed(HEADERS[:-3]),
        "Extra",
        "Extra",
        HEADERS[-1],
    ]
    first_ts = LOADED_AT + timedelta(days=1)
    second_ts = LOADED_AT + timedelta(days=2)
    sheets = [
        (1, "a.xlsx", first_ts, "jan-2026", HEADERS),
        (2, "a.xlsx", first_ts, "JAN-2026", HEADERS),
        (3, "b.xlsx", second_ts, "JAN-2026", shuffled_headers),
        (4, "c.xlsx", second_ts, "JAN-2026", HEADERS),
        (5, "c.xlsx", second_ts, "MAR-2026", []),
        (6, "c.xlsx", second_ts, "RET-2026", HEADERS),
    ]
    edge_case_rows = [
        [],
        [None] * 40,
        [""],
        ["\x1c\u2028 Total\u3000"],
        [*[None] * 35, "far"],
        HEADERS,
    ]
    rows = [(99, 2, ["unlisted sheet"])]
    files = [(9, "cut.xlsx", second_ts, b"PK\x03\x04")]
    for sheet_id, file_name, delivered_at, sheet_name, headers in sheets:
        data_rows = [
            make_cells(row, headers) for row in edge_case_declarations(30, seed=1)
        ]
        if sheet_name != "RET-2026":
            rows += zip(
                itertools.repeat(sheet_id),
                itertools.count(2),
                data_rows + edge_case_rows,
            )
        content = build_workbook(
            {
                sheet_name: [
                    headers,
                    *([] if sheet_name == "RET-2026" else make_sheet(1, 2)[1:]),
                ]
            }
        )
        files.append((sheet_id, file_name, delivered_at, content))
    postal_lines = [
        "01000001,header that looks like a record",
        '\u00a001000001 ,"Rua ""A"", 1",NA," NA",1,2,extra',
        "01000001,Rua\\B,,Vila Ômega",
        '"NULL",Rua C,,Sem Código,1,2',
        " ,Rua D,,Em Branco,1,2",
        "\t,Rua E",
        "",
        " \t",
        ",,,,,",
        '01000004,,"", ,#N/A N/A,nan ',
    ]
    return {
        "raw_transactions": edge_case_declarations(600, seed=1),
        "workbook_files": files,
        "delivered_sheets": sheets,
        "sheet_rows": rows,
        "postal_lookup": POSTAL,
        "postal_file_lines": list(zip(itertools.count(5, 3), postal_lines))[::-1],
        "use_codes": USES,
        "standard_codes": STANDARDS,
    }
