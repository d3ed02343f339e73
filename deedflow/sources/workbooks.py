"""Distributed reader for delivered XLSX files.

Files are decoded by the task that reads them. Their bytes are never shuffled, cached or staged,
and private cells are redacted before they leave the decoder.
"""

import itertools
import math
import re
import sys
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    pmod,
    regexp_extract,
    try_to_timestamp,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from deedflow.schemas import MONTH_SHEET_PATTERN, PRIVATE_HEADERS, WORKBOOK_FILES
from deedflow.sources import folders, xlsx
from deedflow.sources.tables import Table, is_table

# Pickle the decoder by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOADABLE = "ok"
NO_MONTH_SHEET = "no_month_sheet"
UNREADABLE = "unreadable"

_ROWS_PER_BLOCK = 1000
# Each split scans the whole table, which is cheap compared with decoding its own workbooks.
_MAX_SPLITS = 8
_FILE_COLUMNS = ["file_id", "file_name", "delivered_at"]
_STRING_LIST_TYPE = pa.list_(pa.string())
_BLOCK_SCHEMA = pa.schema(
    {
        "file_status": pa.string(),
        "problem": pa.string(),
        "tab_no": pa.int32(),
        "sheet_name": pa.string(),
        "headers": _STRING_LIST_TYPE,
        "rows": pa.list_(pa.struct({"row_no": pa.int32(), "cells": _STRING_LIST_TYPE})),
    }
)


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read workbooks from an XLSX file, a directory of them, or a table of file contents."""
    folders.require_exists(spark, path)
    if is_table(path):
        return Table(spark, path, WORKBOOK_FILES).read()
    return read_landed_files(spark.read, path)


def read_landed_files(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Recursively read a directory's XLSX files into the ``schemas.WORKBOOK_FILES`` schema.

    Files in a directory named with a UTC timestamp, like ``20261105T102500``, form one delivery
    with that timestamp. Any other file is a separate delivery, dated by its modification time.
    """
    files_df = reader.load(
        path,
        "binaryFile",
        pathGlobFilter="*.[xX][lL][sS][xX]",
        recursiveFileLookup=True,
    )
    timestamp_str = concat(
        regexp_extract("path", r"/(\d{8}T\d{6})/[^/]+\z", 1), lit("Z")
    )
    dir_timestamp = try_to_timestamp(timestamp_str, lit("yyyyMMdd'T'HHmmssX"))
    return files_df.select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_name"),
        coalesce(dir_timestamp, "modificationTime").alias("delivered_at"),
        "content",
    )


def increase_read_parallelism(files_df: DataFrame) -> DataFrame:
    """Split the scan into more tasks when the input has fewer Parquet files than there are cores.

    Otherwise one task would decode a whole row group. A shuffle would write private cells to disk,
    so several tasks read each row group instead, and each filters to one hash bucket of workbooks.
    """
    num_parquet_files = (
        0 if files_df.isStreaming else sum(map(is_table, files_df.inputFiles()))
    )
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    if not 0 < num_parquet_files < num_cores:
        return files_df
    num_splits = min(math.ceil(num_cores / num_parquet_files), _MAX_SPLITS)
    bucket = pmod(xxhash64("file_id"), lit(num_splits))
    return reduce(
        DataFrame.union,
        [files_df.where(bucket == index) for index in range(num_splits)],
    )


def scan_workbooks(files_df: DataFrame, with_rows: bool = True) -> DataFrame:
    """Decode workbooks into blocks of rows, holding one block in memory per task.

    A month sheet produces one record per 1,000 ``rows`` below its ``headers``. Each row has a
    ``row_no`` and positional ``cells``. Empty cells are null and non-empty private cells are
    redacted to ``''``. If ``with_rows`` is false, rows are validated but not returned.

    Each file ends with metadata records whose ``rows`` is null: one per sheet or, if decoding
    failed, a single record with ``tab_no`` 0 and the error in ``problem``. Rows emitted before
    such a failure must be discarded; see ``bronze.exclude_unreadable_files``.
    """
    schema = StructType(
        [*files_df.select(_FILE_COLUMNS).schema, *from_arrow_schema(_BLOCK_SCHEMA)]
    )
    decode = partial(_decode_files, with_rows=with_rows)
    return increase_read_parallelism(
        files_df.select(*_FILE_COLUMNS, "content")
    ).mapInArrow(decode, schema)


def _decode_files(
    batches: Iterator[pa.RecordBatch], with_rows: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = batch.select(_FILE_COLUMNS)
        for index, content in enumerate(batch["content"]):
            file_cols = metadata.slice(index, 1).columns
            for block in _decode_or_reject(content.as_py() or b"", with_rows):
                yield pa.record_batch(
                    file_cols + block.columns, _FILE_COLUMNS + _BLOCK_SCHEMA.names
                )


def _decode_or_reject(content: bytes, with_rows: bool) -> Iterator[pa.RecordBatch]:
    try:
        yield from _decode_workbook(xlsx.Workbook(content), with_rows)
    except xlsx.DECODING_ERRORS as error:
        yield _make_block(file_status=UNREADABLE, problem=repr(error), tab_no=0)


def _decode_workbook(
    workbook: xlsx.Workbook, with_rows: bool
) -> Iterator[pa.RecordBatch]:
    month_sheets = {
        name for name, _ in workbook.sheets if re.fullmatch(MONTH_SHEET_PATTERN, name)
    }
    status = LOADABLE if month_sheets else NO_MONTH_SHEET
    if not workbook.sheets:
        raise ValueError("A workbook has at least one sheet")
    metadata_blocks = []
    for tab_no, (name, part) in enumerate(workbook.sheets, start=1):
        headers, rows = (
            _split_header(workbook.rows(part)) if name in month_sheets else (None, ())
        )
        sheet = {
            "file_status": status,
            "tab_no": tab_no,
            "sheet_name": name,
            "headers": headers,
        }
        metadata_blocks.append(_make_block(**sheet))
        while block_rows := list(itertools.islice(rows, _ROWS_PER_BLOCK)):
            if with_rows:
                yield _make_block(**sheet, rows=block_rows)
    yield from metadata_blocks


def _split_header(
    rows: Iterator[tuple[int, list]],
) -> tuple[list, Iterator[tuple[int, list]]]:
    """Return the header (row 1) and the data rows with their private cells redacted."""
    peeked = list(itertools.islice(rows, 1))
    headers = peeked.pop()[1] if peeked and peeked[0][0] == 1 else []
    private_indices = [
        i for i, header in enumerate(headers) if header in PRIVATE_HEADERS.values()
    ]

    def redact_row(row: tuple[int, list]) -> tuple[int, list]:
        cells = row[1]
        for index in private_indices:
            if index < len(cells) and cells[index]:
                cells[index] = ""
        return row

    return headers, map(redact_row, itertools.chain(peeked, rows))


def _make_block(**fields) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([fields], _BLOCK_SCHEMA)
