"""Catalog of the tables stored under a warehouse root directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from deedflow import schemas
from deedflow.sources.folders import new_scratch_path
from deedflow.sources.tables import Table


class Bronze(NamedTuple):
    """The ingested, untyped bronze tables from which every model is built."""

    raw: DataFrame
    postal: DataFrame
    uses: DataFrame
    standards: DataFrame


class Warehouse:
    """A directory that stores each table as ``<name>.parquet``. Any table may be missing."""

    def __init__(self, spark: SparkSession, root: str):
        def make_table(
            name: str,
            schema: schemas.TableSchema,
            partition_by: str | None = None,
            *sort_by: str,
        ) -> Table:
            return Table(
                spark,
                f"{root.rstrip('/')}/{name}.parquet",
                schema,
                partition_by,
                sort_by,
            )

        self.spark = spark
        self.root = root

        self.workbook_files = make_table("workbook_files", schemas.WORKBOOK_FILES)
        self.delivered_sheets = make_table("delivered_sheets", schemas.DELIVERED_SHEETS)
        self.sheet_rows = make_table("sheet_rows", schemas.SHEET_ROWS)
        self.postal_file_lines = make_table("postal_file_lines", schemas.FILE_LINES)

        self.raw = make_table("raw_transactions", schemas.RAW, "source_sheet")
        self.postal = make_table("postal_lookup", schemas.POSTAL)
        self.uses = make_table("use_codes", schemas.USE_CODES)
        self.standards = make_table("standard_codes", schemas.STANDARD_CODES)

        self.silver = make_table(
            "silver_transactions",
            schemas.SILVER,
            "source_sheet",
            "month_year",
            "bairro_normalized",
        )
        self.gold = {
            "monthly": make_table("gold_monthly_summary", schemas.MONTHLY),
            "ranking": make_table("gold_neighborhood_ranking", schemas.RANKING),
            "segments": make_table("gold_price_per_m2", schemas.SEGMENTS),
        }

        self.sale_keys = make_table("sale_keys", schemas.SALE_KEYS, "source_sheet")
        self.sheet_health = make_table("sheet_health", schemas.SHEET_HEALTH)
        self.built_from = make_table("built_from", schemas.BUILD_LINEAGE)
        self.last_load = make_table("last_load", schemas.LAST_LOAD)
        self.rejected_files = make_table("rejected_files", schemas.REJECTED_FILES)
        self.run_report = make_table("run_report", schemas.CHECK_REPORT)

    @classmethod
    def empty(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory, for trial runs."""
        return cls(spark, new_scratch_path(spark))

    def bronze(self) -> Bronze:
        """Read the bronze tables that the models are built from."""
        lookups = self.postal.read(), self.uses.read(), self.standards.read()
        return Bronze(self.raw.read(), *lookups)

    def models(self) -> dict[str, DataFrame]:
        """Read the silver and gold models, keyed by the names used in reports."""
        return {name: table.read() for name, table in self.model_tables().items()}

    def input_tables(self) -> dict[str, Table]:
        """Return the tables read by :meth:`bronze`, keyed by name."""
        return {name: getattr(self, name) for name in Bronze._fields}

    def model_tables(self) -> dict[str, Table]:
        """Return the tables read by :meth:`models`, keyed by name."""
        return {"silver": self.silver, **self.gold}
