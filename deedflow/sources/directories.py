"""CSV readers for the postal directory and the code lists.

All columns are read as strings to preserve leading zeros in codes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv, when

from deedflow.schemas import FILE_LINES, POSTAL, TableSchema, to_ddl
from deedflow.sources import folders
from deedflow.sources.tables import Table, is_table

# Strings that represent null in the postal directory.
NULL_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Quotes inside a quoted field are escaped by doubling, and backslashes are literal.
_CSV_OPTIONS = {"escape": '"'}


def read_postal_records(spark: SparkSession, path: str) -> DataFrame:
    """Read untrimmed postal records from a CSV file or a table of CSV lines.

    The header names only five of the six columns, so it is skipped and fields map by position.
    """
    folders.require_exists(spark, path)
    if is_table(path):
        records_df = _parse_csv_lines(Table(spark, path, FILE_LINES).read())
    else:
        records_df = spark.read.csv(path, to_ddl(POSTAL), header=True, **_CSV_OPTIONS)
    return records_df.withColumns(
        {name: when(~col(name).isin(NULL_TOKENS), col(name)) for name in POSTAL}
    )


def read_code_list(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read a code list from a table or from a CSV file whose header matches the schema."""
    folders.require_exists(spark, path)
    if is_table(path):
        return Table(spark, path, schema).read()
    return spark.read.csv(
        path,
        to_ddl(schema),
        header=True,
        enforceSchema=False,
        multiLine=True,
        **_CSV_OPTIONS
    )


def _parse_csv_lines(lines_df: DataFrame) -> DataFrame:
    header_line_no = lines_df.agg(F.min("line_no")).scalar()
    return (
        lines_df.filter(
            (col("line_no") != header_line_no) & col("line_text").rlike(r"[^ \t]")
        )
        .select(from_csv("line_text", to_ddl(POSTAL), _CSV_OPTIONS).alias("record"))
        .select("record.*")
    )
