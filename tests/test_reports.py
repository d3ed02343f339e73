"""Tests for report output under different user-selected filters."""

import pytest

from deedflow import schemas
from deedflow.jobs.build import rebuild_gold
from deedflow.plans import analysis, reports, silver
from deedflow.plans.reports import ReportFilter
from deedflow.sources.tables import register_view
from deedflow.sources.warehouse import Warehouse
from tests.samples import LOADED_AT, make_declaration, make_df

# Neighborhood, month of 2026, price, sale count and field overrides.
MARKET = [
    ("ALFA", 1, 100, 1, {}),
    ("ALFA", 2, 150, 5, {}),
    ("ALFA", 3, 135, 5, {}),
    ("D'BETA", 2, 200, 4, {"uso_iptu_codigo": None}),
    ("D'BETA", 3, 180, 4, {"uso_iptu_codigo": None}),
    ("GAMA", 1, 100, 7, {}),
    ("DELTA", 3, 100, 3, {}),
    *[("TERRA", month, 100, 10, {"area_construida_m2": "0"}) for month in range(1, 7)],
]


@pytest.fixture(scope="module")
def gold(spark, awkward_dir):
    rows = []
    for neighborhood, month, price, count, overrides in MARKET:
        sale_fields = {
            "data_transacao": f"2026-{month}-1",
            "valor_transacao": str(price),
        }
        rows += [
            make_declaration(bairro=neighborhood, **sale_fields, **overrides)
        ] * count
    bronze = (
        Warehouse(spark, awkward_dir)
        .bronze()
        ._replace(raw=make_df(spark, schemas.RAW, rows))
    )
    sales_df = silver.silver_transactions(bronze, LOADED_AT)
    return rebuild_gold(sales_df, Warehouse.empty(spark).gold, LOADED_AT)


def places(df) -> set[str]:
    return {row.bairro_normalized for row in df.collect()}


def test_price_change_uses_filtered_out_low_volume_month_as_baseline(gold):
    table_df = reports.ranking_table(
        gold["ranking"], ReportFilter(start="2026-02", places=["ALFA"])
    )
    result_df = table_df.orderBy("position").select(
        "month_label", "price_change_text", "price_trend"
    )
    assert result_df.collect() == [
        ("Fevereiro/2026", "+50.00%", "up"),
        ("Março/2026", "-10.00%", "down"),
    ]


def test_top_movers_includes_price_drops_and_breaks_ties_by_name(gold):
    movers = reports.top_movers(
        gold["ranking"], ReportFilter(end="2026-03"), limit=2
    ).collect()
    assert [(*row[:3], row[-1]) for row in movers] == [
        (1, "TERRA", "2026-03", 0),
        (2, "ALFA", "2026-03", -10),
    ]


def test_city_trend_computes_changes_within_selected_period(gold):
    trend_df = reports.city_trend(gold["monthly"], ReportFilter("2026-03", "2026-04"))
    assert [(row.position, row.mom_m2_pct) for row in trend_df.collect()] == [
        (1, None),
        (2, 0),
    ]
    kpis = reports.headline_kpis(trend_df).first()
    assert (kpis.price_per_m2_text, kpis.m2_delta_text, kpis.total_text) == (
        "—/m²",
        "+0.0%",
        "32",
    )


def test_segments_default_to_top_neighborhoods_by_volume_and_exclude_land(gold):
    def get_trend(**filters):
        return reports.segment_trend(gold["segments"], ReportFilter(**filters))

    assert places(get_trend()) == {"ALFA", "D'BETA", "GAMA"}
    assert places(reports.segment_snapshot(get_trend())) == {"ALFA", "D'BETA"}
    assert places(get_trend(places=["DELTA", "TERRA"])) == {"DELTA"}
    assert places(get_trend(uses=["Tipo não identificado"])) == {"D'BETA"}


def test_view_parameters_prevent_sql_injection(spark, gold):
    register_view(gold["ranking"], "published")

    def query_neighborhoods(*names: str):
        return places(
            reports.query_ranking_view(spark, "published", ReportFilter(places=names))
        )

    assert query_neighborhoods("D'BETA", "x') OR ('1' = '1") == {"D'BETA"}
    assert len(query_neighborhoods()) == 5


def test_default_month_is_earliest_when_all_price_changes_are_null(gold):
    first_months_df = gold["ranking"].filter("kpi_mom_price_change_pct IS NULL")
    assert sorted(reports.ranking_months(first_months_df).collect()) == [
        ("2026-01", True),
        ("2026-02", False),
        ("2026-03", False),
    ]


def test_reports_are_empty_when_filter_matches_no_rows(gold):
    no_match_filter = ReportFilter("2030-01", "2030-02")
    results = [
        reports.headline_kpis(reports.city_trend(gold["monthly"], no_match_filter)),
        reports.top_movers(gold["ranking"], no_match_filter),
        reports.ranking_table(gold["ranking"], no_match_filter),
        reports.segment_snapshot(
            reports.segment_trend(gold["segments"], no_match_filter)
        ),
        reports.drill_down_neighborhood(gold["segments"], "ALFA", uses=["none such"]),
    ]
    assert all(result.isEmpty() for result in results)


def test_constant_series_has_zero_growth_and_null_goodness_of_fit(gold):
    constant_df = gold["ranking"].fillna(0.1, "kpi_median_price_per_m2")
    assert analysis.fit_price_trend(constant_df).collect() == [
        ("TERRA", 6, "2026-01", "2026-06", 0.0, None)
    ]
