"""Tests for physical plan properties that determine whether the jobs scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from deedflow.jobs.build import rebuild_gold
from deedflow.jobs.restate import filter_by_groups
from deedflow.operators import distributions
from deedflow.operators.joins import lookup
from deedflow.plans import gold, reports, silver
from deedflow.queries import inputs, loading, models, quality
from deedflow.sources.folders import stored
from deedflow.sources.tables import Table
from deedflow.sources.warehouse import Warehouse
from deedflow.streaming.runs import read_workbook_stream

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
HUGE_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return capture_plan


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return session


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_silver_avoids_sales_shuffle_and_python_udfs(session, given_dir, plan_of, size):
    session.conf.set("spark.sql.adaptive.enabled", False)
    bronze = Warehouse(session, str(Path(given_dir).with_name(size))).bronze()
    sales_df = silver.silver_transactions(bronze, inputs.get_as_of_time())
    plan = plan_of(sales_df)
    assert re.findall(r" Exchange \w+\((\w+)", plan) == ["cep"]
    assert "Python" not in plan
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(sales_df, "codegen"))
    assert max(map(int, method_sizes)) < HUGE_METHOD_BYTES


def test_medians_use_single_pruned_scan_without_buffering_groups(
    session, given_dir, plan_of
):
    ranking_df = gold.RANKING.build(
        inputs.load_sales(session, given_dir, gold.NEIGHBORHOOD),
        inputs.get_as_of_time(),
    )
    ranking_df.collect()
    plan = plan_of(ranking_df)
    read_schemas = re.findall(r"raw_transactions.*ReadSchema: struct<(.*)>", plan)
    assert [schema.count(":") for schema in read_schemas] == [5]
    assert not re.search("percentile|collect_list", plan)


def test_small_segments_are_shuffled_once(session, warehouse, plan_of, monkeypatch):
    columns = {
        gold.NEIGHBORHOOD: expr("string(id % 50)"),
        gold.PROPERTY_USE: lit("LOTE"),
        gold.MONTH: lit("2026-01"),
        gold.PRICE_PER_M2: expr("double(id)"),
    }
    sales_df = stored(session.range(500).withColumns(columns))
    plans = []
    monkeypatch.setattr(Table, "replace", lambda table, df: plans.append(plan_of(df)))
    rebuild_gold(
        sales_df, {"segments": warehouse.gold["segments"]}, inputs.get_as_of_time()
    )
    assert [plan.count(" Exchange ") for plan in plans] == [1]


def test_median_refinement_reduces_rows_to_sort_in_dense_bucket(session):
    ratios_df = session.range(10**6).selectExpr("0 AS group", "1 + id * 1e-10 AS ratio")
    counts_df = distributions.count_values(ratios_df, ["group"], ["ratio"])
    args = counts_df, ["group"], ["ratio"], {}, distributions.REFINEMENTS_FOR_DOUBLES
    assert distributions.filter_to_median_buckets(*args).count() == 2
    median = ((1 + 499_999 * 1e-10) + (1 + 500_000 * 1e-10)) / 2
    assert distributions.summarize_counts(*args).collect() == [(0, 10**6, median)]


def test_stale_month_filter_is_pushed_down_to_silver_scan(session, given_dir, plan_of):
    counts_df = gold.RANKING.count_prices(
        models.silver_transactions(session, given_dir)
    )
    plan = plan_of(counts_df.filter(col(gold.MONTH).isin("2026-01", "2026-02")))
    assert "PushedFilters: [In(month_year, [2026-01,2026-02])]" in plan


def test_restating_one_month_skips_most_silver_rows(session, warehouse):
    session.conf.set("spark.sql.adaptive.enabled", False)
    table = Warehouse(session, warehouse.root).silver
    columns = {
        name: lit(None).cast(sql_type) for name, sql_type in table.layout.items()
    }
    columns |= {
        "source_sheet": lit("A"),
        gold.MONTH: expr("concat('2026-0', id % 8 + 1)"),
    }
    sales_df = table.replace(session.range(0, 160_000, 1, 1).withColumns(columns))

    stale_months_df = session.createDataFrame([("2026-03",)], [gold.MONTH])
    filtered_df = filter_by_groups(sales_df, stale_months_df).select(gold.MONTH)

    assert len(filtered_df.collect()) == 20_000
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000


def test_lookup_uses_skew_join_when_too_large_to_broadcast(session, plan_of):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", 40)
    id_col = col("id")
    skewed_df = session.range(0, 90_000, 1, 8).withColumn(
        "key", when(id_col % 3 > 0, id_col)
    )
    lookup_df = session.range(1000).groupBy((id_col % 500).alias("key")).count()

    totals_df = (
        lookup(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.sum("id"), F.sum("count"))
    )

    assert len(totals_df.collect()) == 60_001
    assert "skew=true" in plan_of(totals_df)


def test_top_n_limits_are_applied_before_shuffle(session, given_dir, plan_of):
    ranking_df = inputs.build_gold_table(session, given_dir, "ranking")
    overall_plan = plan_of(reports.top_movers(ranking_df))
    assert "TakeOrderedAndProject" in overall_plan
    assert "GreaterThanOrEqual(transaction_count,3)" in overall_plan
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(reports.top_movers_by_month(ranking_df))
    )


@pytest.mark.parametrize(
    "query", [loading.read_workbook_cells, loading.bind_sheet_rows]
)
def test_private_cells_are_not_shuffled(session, given_dir, plan_of, query):
    assert " Exchange " not in plan_of(query(session, given_dir))


def test_private_cells_are_not_shuffled_with_auto_broadcast_disabled(
    session, given_dir, plan_of, monkeypatch
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert " Exchange " not in plan_of(loading.bind_sheet_rows(session, given_dir))
    monkeypatch.setattr("deedflow.plans.bronze.MAX_SHEETS_AT_ONCE", 3)
    with pytest.raises(ValueError, match="at most 3 sheets"):
        loading.bind_sheet_rows(session, given_dir)


def test_silver_checks_do_not_rescan_raw_table(session, given_dir, plan_of):
    assert "raw_transactions" not in plan_of(quality.silver_checks(session, given_dir))


def test_neighborhood_filter_is_pushed_down_through_view(session, warehouse, plan_of):
    table = Warehouse(session, warehouse.root).gold["ranking"]
    table.create_if_absent()
    table.read().createTempView("ranking")
    filtered_df = reports.query_ranking_view(
        session, "ranking", reports.ReportFilter(places=["A", "B'"])
    )
    assert "In(bairro_normalized, [A,B'])" in plan_of(filtered_df)


def test_streamed_workbooks_are_not_shuffled(session, given_dir, plan_of):
    large_input_path = Path(given_dir).with_name("sf0.1") / "workbook_files.parquet"
    assert "Exchange" not in plan_of(
        read_workbook_stream(session, str(large_input_path))
    )
