"""Loads property-sale declarations into a warehouse, builds its models and reports on them.

The exit status is 1 if a check fails or if refresh, ingest or update rejects a file, and 2 if an
argument is wrong or an input is missing. Warnings give 0.
"""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deedflow.jobs import build, load, restate
from deedflow.operators.checks import FAIL, Verdict
from deedflow.plans import audits, gold, reconcile, reports, suites
from deedflow.queries.inputs import parse_moment, get_as_of_time
from deedflow.session import build_session
from deedflow.sources.folders import stored
from deedflow.sources.tables import register_view
from deedflow.sources.warehouse import Warehouse
from deedflow.sources.workbooks import read_workbook_files, scan_workbooks
from deedflow.streaming.runs import StreamConfig, read_workbook_stream
from deedflow.streaming.workbooks import ingest_workbook_stream

Options = argparse.Namespace

# Report builders. Each takes a function that reads a gold table by name, filters and a top-N limit.
REPORTS = {
    "city-trend": lambda read, filters, top_n: reports.city_trend(
        read("monthly"), filters
    ),
    "headline": lambda read, filters, top_n: reports.headline_kpis(
        reports.city_trend(read("monthly"), filters)
    ),
    "top-movers": lambda read, filters, top_n: reports.top_movers(
        read("ranking"), filters, top_n
    ),
    "top-movers-per-m2": lambda read, filters, top_n: reports.top_movers_by_month(
        read("ranking"), filters, gold.PER_M2_CHANGE, top_n
    ),
    "ranking": lambda read, filters, top_n: reports.ranking_table(
        read("ranking"), filters
    ),
    "levels": lambda read, filters, top_n: reports.rank_by_median_price(
        read("ranking"), filters
    ),
    "segments": lambda read, filters, top_n: reports.segment_trend(
        read("segments"), filters
    ),
    "snapshot": lambda read, filters, top_n: reports.segment_snapshot(
        reports.segment_trend(read("segments"), filters)
    ),
    "options": lambda read, filters, top_n: reports.filter_options(
        *map(read, gold.MODELS), filters
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("deedflow").setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel("ERROR")
    try:
        return int(bool(options.run(Warehouse(spark, options.warehouse), options)))
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"deedflow: error: {error}", file=sys.stderr)
        return 2


def _run_refresh(warehouse: Warehouse, options: Options) -> bool:
    """Load everything, gate the raw table, rebuild the models and test them."""
    inputs = build.InputPaths(
        options.workbooks, options.postal, options.uses, options.standards
    )
    return _show_check_results(
        build.full_refresh(warehouse.spark, inputs, warehouse.root, options.as_of)
    )


def _run_inspect(warehouse: Warehouse, options: Options) -> bool:
    """Before loading, show the sheets whose columns differ from the first of their delivery."""
    files_df = read_workbook_files(warehouse.spark, options.workbooks)
    scan_df = scan_workbooks(files_df, with_rows=False)
    drift_df = audits.workbook_header_drift(scan_df).filter(col("status") == FAIL)
    _show_or_export(drift_df, options)
    return not drift_df.isEmpty()


def _run_ingest(warehouse: Warehouse, options: Options) -> bool:
    """Replace the raw table's sheets by those of delivered workbooks."""
    result = load.ingest_workbooks(
        options.workbooks, warehouse.raw, warehouse.rejected_files
    )
    return result.rejected_files > 0


def _run_update(warehouse: Warehouse, options: Options) -> bool:
    """Load any given workbooks, gate the raw table, catch the models up and test them."""
    if not options.workbooks:
        return _show_check_results(
            restate.validate_and_update_models(warehouse, options.as_of)
        )
    files_df = read_workbook_files(warehouse.spark, options.workbooks)
    return _show_check_results(
        restate.run_monthly_update(warehouse, files_df, options.as_of)
    )


def _run_watch(warehouse: Warehouse, options: Options) -> None:
    """Load the workbooks that have landed since the last watch."""
    files_df = read_workbook_stream(
        warehouse.spark, options.workbooks, options.files_per_batch
    )
    config = StreamConfig(f"{warehouse.root}/watch_state", options.every)
    query = ingest_workbook_stream(
        files_df, warehouse.raw, config, warehouse.rejected_files
    )
    query.awaitTermination()


def _run_load_postal(warehouse: Warehouse, options: Options) -> None:
    """Replace the postal directory."""
    load.load_postal_directory(options.postal, warehouse.postal)


def _run_load_codes(warehouse: Warehouse, options: Options) -> None:
    """Replace the lists of use codes and construction standards."""
    load.load_code_list(options.uses, warehouse.uses)
    load.load_code_list(options.standards, warehouse.standards)


def _run_gate(warehouse: Warehouse, options: Options) -> bool:
    """Check the raw table."""
    return _show_check_results(build.check_raw(warehouse.raw, options.as_of))


def _run_build(warehouse: Warehouse, options: Options) -> None:
    """Rebuild the silver and gold tables from what is loaded."""
    build.rebuild(warehouse, options.as_of)
    build.describe_models(warehouse.models()).show()


def _run_test(warehouse: Warehouse, options: Options) -> bool:
    """Test the built models."""
    return _show_check_results(
        build.check_models(warehouse.models(), warehouse.bronze())
    )


def _run_findings(warehouse: Warehouse, options: Options) -> None:
    """Show or export the rows behind the raw checks and model tests that warn or fail."""
    code_lists = {"use_codes": warehouse.uses, "standard_codes": warehouse.standards}
    tables = {"raw": warehouse.raw, **warehouse.model_tables(), **code_lists}
    existing_dfs = {
        name: table.read() for name, table in tables.items() if table.exists()
    }
    df = suites.failed_check_rows(existing_dfs, options.as_of)
    _show_or_export(
        df.filter(col("check_name").isin(options.check)) if options.check else df,
        options,
    )


def _run_status(warehouse: Warehouse, options: Options) -> bool:
    """Show each sheet's rows and sales, and whether silver was built from them."""
    status_df = stored(
        reconcile.compare_silver(warehouse.bronze(), warehouse.silver.read())
    )
    _show_or_export(status_df.orderBy("source_sheet"), options)
    return not status_df.filter(col("status") == "stale").isEmpty()


def _run_report(warehouse: Warehouse, options: Options) -> None:
    """Show or export a report on the stored gold tables."""
    filters = reports.ReportFilter(
        options.start, options.end, options.min_sales, options.place, options.use
    )
    if warehouse.last_load.is_complete():
        print("Last load (UTC):", warehouse.last_load.read().first().label)
    df = REPORTS[options.name](
        lambda name: warehouse.gold[name].read(), filters, options.top
    )
    # The leading columns of every report are its sort keys.
    _show_or_export(df.orderBy(*df.columns), options)


def _run_sql(warehouse: Warehouse, options: Options) -> None:
    """Run SQL over the views silver, monthly, ranking and segments."""
    for name, df in warehouse.models().items():
        register_view(df, name)
    params = dict(binding.split("=", 1) for binding in options.bind)
    _show_or_export(warehouse.spark.sql(options.statement, args=params), options)


def _show_check_results(verdict: Verdict) -> bool:
    verdict.report.orderBy("table_name", "check_name").show(
        verdict.report.count(), truncate=False
    )
    return verdict.blocked


def _show_or_export(df: DataFrame, options: Options) -> None:
    if options.csv:
        df.write.csv(options.csv, header=True, escape='"')
    else:
        df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="deedflow", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    parser.add_argument(
        "--as-of",
        type=parse_moment,
        default=get_as_of_time(),
        help="ISO time of the run; else now",
    )
    subparsers = parser.add_subparsers(required=True)
    input_help = {
        "workbooks": "an XLSX file or a folder of them",
        "postal": "the postal directory as CSV",
        "uses": "the use codes as CSV",
        "standards": "the construction standards as CSV",
    }

    def add_command(
        name: str, handler: Callable, *required_inputs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for input_name in required_inputs:
            subparser.add_argument(
                f"--{input_name}", required=True, help=input_help[input_name]
            )
        return subparser

    add_command("refresh", _run_refresh, *input_help)
    add_command("ingest", _run_ingest, "workbooks")
    add_command("update", _run_update).add_argument(
        "--workbooks", help=input_help["workbooks"]
    )
    add_command("load-postal", _run_load_postal, "postal")
    add_command("load-codes", _run_load_codes, "uses", "standards")
    add_command("gate", _run_gate)
    add_command("build", _run_build)
    add_command("test", _run_test)

    watch = add_command("watch", _run_watch, "workbooks")
    watch.add_argument(
        "--every", help="keep watching at this interval, such as '1 hour'"
    )
    watch.add_argument(
        "--files-per-batch", type=int, help="load at most so many files at a time"
    )

    findings = add_command("findings", _run_findings)
    findings.add_argument(
        "--check", action="append", default=[], help="may be repeated"
    )

    report = add_command("report", _run_report)
    report.add_argument("name", choices=REPORTS)
    report.add_argument("--start", metavar="YYYY-MM")
    report.add_argument("--end", metavar="YYYY-MM")
    report.add_argument("--min-sales", type=int, default=reports.MIN_SALES)
    report.add_argument("--place", action="append", default=[], help="may be repeated")
    report.add_argument("--use", action="append", default=[], help="may be repeated")
    report.add_argument("--top", type=int, default=reports.TOP_MOVERS_LIMIT)

    sql = add_command("sql", _run_sql)
    sql.add_argument("statement")
    sql.add_argument("--bind", action="append", default=[], metavar="NAME=VALUE")

    inspect = add_command("inspect", _run_inspect, "workbooks")
    status = add_command("status", _run_status)
    for command in (report, sql, inspect, status, findings):
        command.add_argument(
            "--rows", type=int, default=100, help="rows to show on the screen"
        )
        command.add_argument("--csv", help="write all rows to this new folder instead")
    return parser
