"""Builders for small document DataFrames, and reference implementations shared across tests."""

import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "text_hash decided_doc_id count group stays size rows copies copy term start a.b".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, ...)`` rows, adding columns to test name collisions."""
    docs_df = table(
        spark, rows, f"doc_id long, text string{extra_ddl and ', '}{extra_ddl}"
    )
    return docs_df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def run_sql(text: str, data_dir: str, *table_names: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in table_names:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(text).to_arrow_table()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def whitespace_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def index_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def plain_simhash(text: str | None) -> int:
    tokens = whitespace_tokens(text)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = [
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    ]
    return int("".join(bits) or "0", 2)


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def reference_hamming_pairs(fingerprints: dict, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, left in fingerprints.items()
        for b, right in fingerprints.items()
        if a < b and ((left ^ right) % 2**64).bit_count() <= max_distance
    ]
