"""Test queries against hand-calculated results on small datasets, covering boundaries and ties."""

from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from typing import NamedTuple

import pytest

from deedflow.queries import (
    analysis,
    loading,
    models,
    quality,
    refreshes,
    reports,
    spellings,
)
from deedflow.schemas import FIELD_HEADERS
from tests.samples import LOADED_AT, make_cells, make_declaration, write_tables

FIELDS = list(FIELD_HEADERS.values())
CODES = {
    "use_codes": [("07", "LOTE", "SOLO")],
    "standard_codes": [("600", "CASA", "CASA")],
}


class Example(NamedTuple):
    query: Callable
    tables: dict
    columns: str
    expected: list[tuple]
    where: str = "true"


def make_sales(
    count: int, place: str | None, month: str, price: int, **overrides
) -> list[dict]:
    fields = {"valor_transacao": str(price), "area_construida_m2": "10"} | overrides
    return [
        make_declaration(bairro=place, data_transacao=f"{month}-01", **fields)
    ] * count


def raw(*row_overrides: dict) -> dict:
    return {
        "raw_transactions": [
            make_declaration(**overrides) for overrides in row_overrides
        ]
    }


NO_CODES = {"uso_iptu_codigo": None, "padrao_iptu_codigo": None}

# The citywide median price rises from 100 to 120. Three neighborhoods match that growth rate, one
# rises by exactly 15%, and one has no January sales.
MARKET = {
    "raw_transactions": [
        *make_sales(10, "Alfa", "2026-01", 100, valor_venal_proporcional="200"),
        *make_sales(10, "Alfa", "2026-02", 120, valor_venal_proporcional="120"),
        *make_sales(10, "Beta", "2026-01", 200, valor_venal_proporcional="0"),
        *make_sales(10, "Beta", "2026-02", 240),
        *make_sales(3, "Gama", "2026-01", 100),
        *make_sales(3, "Gama", "2026-02", 115),
        *make_sales(2, "Delta", "2026-01", 100),
        *make_sales(3, "Delta", "2026-02", 120, area_construida_m2="0"),
        *make_sales(3, "Omega", "2025-12", 100, **NO_CODES),
        *make_sales(3, "Omega", "2026-02", 90, **NO_CODES),
    ]
}

DAYS_35 = LOADED_AT + timedelta(35)
JUST_OVER_70 = LOADED_AT + timedelta(70, 1)
DRIFTED_HEADERS = [
    *(h for h in FIELDS if h != "CEP"),
    "CEP ",
    "Bairro",
    None,
    "Matrícula do Imóvel",
]
RAW_TRANSACTION_INPUTS = {
    "raw_transactions": [
        *make_sales(100, "Alfa", "2026-01", 100),
        *make_sales(
            99, "Alfa", "2026-02", 200, source_sheet="FEV-2026", ingested_at=DAYS_35
        ),
        *make_sales(
            1, "Alfa", "2026-03", 300, source_sheet="MAR-2026", ingested_at=JUST_OVER_70
        ),
    ],
    "delivered_sheets": [
        (1, "a", LOADED_AT + timedelta(80), "FEV-2026", FIELDS),
        (2, "b", LOADED_AT + timedelta(90), "FEV-2026", FIELDS),
        (3, "b", LOADED_AT + timedelta(90), "MAR-2026", DRIFTED_HEADERS),
        (4, "b", LOADED_AT + timedelta(90), "Notes", []),
    ],
    "sheet_rows": [
        (1, 2, [" "]),
        (1, 3, [None]),
        (2, 2, make_cells(*make_sales(1, "Alfa", "2026-02", 250), FIELDS)),
        (2, 3, make_cells(*make_sales(1, "Alfa", "2026-04", 400), FIELDS)),
    ],
}

POSTAL_LOOKUP_INPUTS = {
    "postal_lookup": [
        *[("01000001", None, None, name) for name in ("alfa", "alfa", "Zona")],
        ("01000002", None, None, " "),
        ("01000003", None, None, "Beta"),
    ],
    "postal_file_lines": [(1, "header"), (2, "01000001,,,Nova,1,1")],
    "raw_transactions": [
        *make_sales(2, None, "2026-01", 10, cep="01000-001"),
        *make_sales(1, None, "2026-02", 20, cep="1000001"),
        *make_sales(1, None, "2026-01", 30, cep="01.000-001"),
        *make_sales(1, None, "2026-01", 40, cep="1000003"),
        *make_sales(1, "Gama", "2026-01", 50, cep="1000001"),
    ],
}

FILING_INPUTS = {
    "raw_transactions": [
        *make_sales(3, "Alfa", "2025-12", 10, source_sheet="DEZ-2025"),
        *make_sales(1, "Alfa", "2026-01", 20, source_sheet="DEZ-2025"),
        *make_sales(1, "Alfa", "2025-12", 10, source_sheet="ABR-2026"),
        *make_sales(1, "Alfa", "2025-12", 30, source_sheet="ABR-2026"),
        *make_sales(2, "Alfa", "2025-12", 40, source_sheet="RET-2026"),
    ]
}

EXAMPLES = [
    Example(
        analysis.top_movers_by_use,
        MARKET,
        "uso_desc position bairro_normalized kpi_mom_price_change_pct",
        [
            ("LOTE", 1, "ALFA", 20),
            ("LOTE", 2, "BETA", 20),
            ("LOTE", 3, "DELTA", 20),
            ("LOTE", 4, "GAMA", 15),
            ("UNKNOWN", 1, "OMEGA", -10),
        ],
    ),
    Example(
        analysis.price_per_m2_by_standard,
        MARKET,
        "bairro_normalized padrao_desc transaction_count kpi_median_price_per_m2",
        [
            ("ALFA", "CASA", 10, 12),
            ("BETA", "CASA", 10, 24),
            ("GAMA", "CASA", 3, 11.5),
            ("OMEGA", "UNKNOWN", 3, 9),
        ],
        where="month_year = '2026-02'",
    ),
    Example(
        analysis.neighborhoods_versus_city,
        MARKET,
        "bairro_normalized city_change_pct verdict",
        [
            ("GAMA", 20, "behind"),
            *[(place, 20, "level") for place in ("ALFA", "BETA", "DELTA")],
        ],
    ),
    Example(
        analysis.thin_market_outliers,
        MARKET,
        "bairro_normalized month_year kpi_mom_price_change_pct valor_transacao price_per_m2",
        [("DELTA", "2026-02", 20, 120, None)] * 3,
    ),
    Example(
        analysis.investment_shortlist,
        MARKET,
        "position bairro_normalized kpi_median_price_per_m2",
        [(1, "ALFA", 10), (1, "ALFA", 12), (2, "BETA", 20), (2, "BETA", 24)],
    ),
    Example(
        analysis.year_appreciation,
        MARKET,
        "position bairro_normalized first_median last_median change_pct",
        [
            (1, "ALFA", 100, 120, 20),
            (2, "BETA", 200, 240, 20),
            (3, "GAMA", 100, 115, 15),
        ],
    ),
    Example(
        analysis.declared_versus_assessed,
        MARKET,
        "*",
        [("ALFA", 20, 20, 10, 0.75), ("BETA", 20, 0, 0, None)],
        where="sale_count = 20",
    ),
    Example(
        reports.rank_by_level,
        MARKET,
        "bairro_normalized position_per_m2 position_price",
        [
            ("BETA", 1, 1),
            ("ALFA", 2, 2),
            ("GAMA", 3, 4),
            ("OMEGA", 4, 5),
            ("DELTA", 5, 3),
        ],
    ),
    Example(
        reports.flag_low_support,
        MARKET,
        "display_name month_year low_support thin_base",
        [
            ("⚠ DELTA", "2026-01", True, None),
            ("DELTA", "2026-02", False, True),
            ("OMEGA", "2025-12", False, None),
            ("OMEGA", "2026-02", False, False),
        ],
        where="bairro_normalized IN ('DELTA', 'OMEGA')",
    ),
    Example(
        quality.coverage_profile,
        MARKET,
        "*",
        [("2025-12", 3, 1, 3, 0), ("2026-01", 25, 2, 25, 0), ("2026-02", 29, 4, 26, 3)],
    ),
    Example(
        quality.repeat_impact,
        MARKET,
        "*",
        [
            ("2025-12", 3, 300, 100, 1, 100, 100),
            ("2026-01", 25, 3500, 100, 2, 300, 150),
            ("2026-02", 29, 4575, 120, 4, 565, 117.5),
        ],
    ),
    Example(
        spellings.ranking_by_canonical_name,
        {
            "raw_transactions": [
                *make_sales(2, "Moinho", "2026-01", 10),
                *make_sales(1, "Moinha", "2026-01", 40),
                *make_sales(1, "Moinhos", "2026-01", 70, cep="2000002"),
            ]
        },
        "bairro_normalized transaction_count kpi_median_price",
        [("MOINHO", 3, 10), ("MOINHOS", 1, 70)],
    ),
    Example(
        loading.load_audit,
        RAW_TRANSACTION_INPUTS,
        "sheet_name rows_deleted rows_inserted",
        [
            ("FEV-2026", 99, 1),
            ("TOTAL", 99, 1),
            ("FEV-2026", 1, 2),
            ("MAR-2026", 1, 0),
            ("TOTAL", 2, 2),
        ],
    ),
    Example(
        loading.sheet_column_report,
        RAW_TRANSACTION_INPUTS,
        "sheet_id header finding rows_affected",
        [
            (3, "CEP", "missing", 0),
            (3, "CEP ", "unknown", 0),
            (3, "Bairro", "repeated", 0),
            (3, "Matrícula do Imóvel", "private", 0),
        ],
    ),
    Example(
        loading.check_load_gaps,
        RAW_TRANSACTION_INPUTS,
        "row_count gap_seconds status",
        [(100, None, "pass"), (99, 3_024_000, "pass"), (1, 3_024_001, "warn")],
    ),
    Example(
        loading.check_sheet_row_floor,
        RAW_TRANSACTION_INPUTS,
        "*",
        [("JAN-2026", 100, "pass"), ("FEV-2026", 99, "warn"), ("MAR-2026", 1, "warn")],
    ),
    Example(
        refreshes.reconcile_gold,
        RAW_TRANSACTION_INPUTS,
        "month_year stored_median_price fresh_median_price status",
        [
            ("2026-01", 100, 100, "match"),
            ("2026-02", 200, 250, "differs"),
            ("2026-03", 300, None, "orphan"),
            ("2026-04", None, 400, "missing"),
        ],
        where="grain = 'monthly'",
    ),
    Example(
        models.postal_neighborhoods,
        POSTAL_LOOKUP_INPUTS,
        "*",
        [("01000001", "Zona", 3, 2), ("01000003", "Beta", 1, 1)],
    ),
    Example(
        refreshes.postal_refresh_impact,
        POSTAL_LOOKUP_INPUTS,
        "*",
        [("ZONA", "NOVA", 3, 40, 2), ("BETA", "DESCONHECIDO", 1, 40, 1)],
    ),
    Example(
        quality.postal_fill_coverage,
        POSTAL_LOOKUP_INPUTS,
        "*",
        [
            ("2026-01", 5, 4, 3, 4, 1, 4),
            ("2026-02", 1, 1, 1, 1, 0, 1),
            ("ALL", 6, 5, 4, 5, 1, 4),
        ],
    ),
    Example(
        quality.filing_lag_profile,
        FILING_INPUTS,
        "*",
        [
            ("DEZ-2025", 0, 3, 30, 0.75),
            ("DEZ-2025", -1, 1, 20, 0.25),
            ("ABR-2026", 4, 2, 40, 1),
            ("RET-2026", None, 2, 80, 1),
        ],
    ),
    Example(
        quality.price_distribution_drift,
        FILING_INPUTS,
        "*",
        [("DEZ-2025", None, 4, None), ("ABR-2026", "DEZ-2025", 2, 0.5)],
    ),
    Example(
        quality.reissued_sales,
        FILING_INPUTS,
        "valor_transacao sale_count array_join(sheets,',')",
        [(10, 4, "ABR-2026,DEZ-2025")],
    ),
    Example(
        quality.rejected_rows,
        raw(
            {"valor_transacao": None, "data_transacao": None},
            *[{"valor_transacao": text} for text in ("1,5", "0.004", "0.005")],
            *[{"data_transacao": text} for text in (None, "2026-02-30")],
        ),
        "valor_transacao reason",
        [
            (None, "value_missing"),
            ("1,5", "value_unreadable"),
            ("0.004", "value_not_positive"),
            ("300000", "date_missing"),
            ("300000", "date_unreadable"),
        ],
    ),
    Example(
        quality.silver_rule_violations,
        raw(
            {"area_construida_m2": "-3"},
            *[{"acc_iptu": year} for year in ("1499", "1500", "2030", "2031")],
            *[{"proporcao_transmitida_pct": share} for share in ("0", "100", "100.01")],
        ),
        "rule_name bad_value",
        [
            ("area_construida_m2_range", -3),
            ("price_per_m2_range", -100_000),
            ("acc_iptu_range", 1499),
            ("acc_iptu_range", 2031),
            ("proporcao_transmitida_pct_range", 100.01),
        ],
    ),
    Example(
        quality.check_values,
        raw(
            *[{"natureza_transacao": "Outros"}] * 2,
            {"uso_iptu_codigo": "9", "uso_iptu_descricao": "Lote"},
            {"uso_iptu_codigo": "9", "uso_iptu_descricao": "LOTE"},
            *[{"bairro": name} for name in ("ALFA©", "SAÚDE")],
        ),
        "*",
        [
            ("numeric_type_code", "Outros", 2),
            ("accepted_use", "Lote", 1),
            ("stray_characters", "ALFA©", 1),
        ],
    ),
    Example(
        quality.unresolved_codes,
        raw(
            *[
                {"uso_iptu_codigo": "7", "uso_iptu_descricao": d}
                for d in ("b", "a", None, None)
            ],
            {
                "uso_iptu_codigo": "7",
                "padrao_iptu_codigo": "1",
                "data_transacao": "2025-03-01",
            },
            {"uso_iptu_codigo": "8", "valor_transacao": "0"},
        ),
        "*",
        [
            ("use", "7", 5, "2025-03", "2026-01", "a"),
            ("standard", "1", 1, "2025-03", "2025-03", None),
        ],
    ),
    Example(
        quality.raw_column_profile,
        raw(*[{"valor_venal_referencia": text} for text in (None, "", "0", "1,50")]),
        "column_name row_count null_count unreadable_count max_length",
        [("valor_venal_referencia", 4, 1, 2, 4), ("numero", 4, 4, None, None)],
        where="column_name IN ('valor_venal_referencia', 'numero')",
    ),
    Example(
        quality.duplicate_natural_keys,
        raw(
            *[{}, {"ingested_at": DAYS_35}, {"complemento": "AP 2"}],
            {"data_transacao": "2026-01-15"},
            *[{"sql_cadastro": None}] * 2,
        ),
        "data_transacao row_count variant_count",
        [("2026-01-15 00:00:00", 3, 2)],
    ),
]


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Yield a future per query. Queries run concurrently as one alone leaves most cores idle."""

    def run_query(example: Example, data_dir: str) -> list:
        result_df = example.query(spark.newSession(), data_dir).filter(example.where)
        return result_df.selectExpr(*example.columns.split()).collect()

    pool, futures = ThreadPoolExecutor(4), {}
    for example in EXAMPLES:
        data_dir = write_tables(
            tmp_path_factory.mktemp("example"), **CODES, **example.tables
        )
        futures[example.query] = pool.submit(run_query, example, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "example", EXAMPLES, ids=lambda example: example.query.__name__
)
def test_query_returns_expected_rows(answers, example):
    assert Counter(map(tuple, answers[example.query].result())) == Counter(
        example.expected
    )
