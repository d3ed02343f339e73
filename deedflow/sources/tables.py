"""Parquet tables with a declared schema, written using Spark's built-in save modes."""

import dataclasses
import secrets
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    regexp_extract,
    substring_index,
    xxhash64,
)

from deedflow.schemas import HIGH_CARDINALITY_COLUMNS, TableSchema, to_ddl
from deedflow.sources import folders

# The directory name Spark uses for a null or empty-string partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum input bytes per task. A task sorts all rows it writes to a partitioned table, and they
# take about ten times as much space in memory as on disk.
SORTED_SPLIT_BYTES = 32 * 2**20
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@dataclasses.dataclass(frozen=True)
class Table:
    """A Parquet table, optionally partitioned by one non-null column.

    Each file is sorted by the ``sort_by`` columns to enable data skipping for filters on them.
    """

    spark: SparkSession
    path: str
    layout: TableSchema
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return folders.exists(self.spark, self.path)

    def is_single_file(self) -> bool:
        """Return whether the table is a single file, as other tools export, not a directory."""
        return folders.is_file(self.spark, self.path)

    def is_complete(self) -> bool:
        """Return whether the last :meth:`overwrite` completed, based on the ``_SUCCESS`` marker."""
        return folders.exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        """Read the declared columns in schema order."""
        df = self._scan().select(*self.layout)
        default_partition_path = (
            f"{self.path}/{self.partition_by}={_HIVE_DEFAULT_PARTITION}"
        )
        if self.partition_by and folders.exists(self.spark, default_partition_path):
            # Partition paths cannot encode an empty string, so Spark reads it back as null.
            return df.fillna("", self.partition_by)
        return df

    def read_partitions(self, values: list) -> DataFrame:
        """Like :meth:`read`, but prune the scan to the given partitions."""
        return self.read().filter(col(self.partition_by).isin(values))

    def read_as_stored(self) -> DataFrame:
        """Read with the merged file schema, including undeclared columns, for schema validation."""
        try:
            actual_schema = dict(
                self.spark.read.parquet(self.path, mergeSchema=True).dtypes
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # An empty partitioned table has no files to infer from, so use the declared schema.
            return self.read()
        if self.partition_by:
            actual_schema[self.partition_by] = self.layout[self.partition_by]
        return dataclasses.replace(self, layout=actual_schema).read()

    def create_if_absent(self) -> None:
        """Create an empty, readable table if it does not exist."""
        if not self.exists():
            self._save(self._no_rows(), "error")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the whole table and return it as written.

        The new data is fully written before the old is removed, so bad input leaves the table
        intact. Spark handles this for partitioned tables. Unpartitioned tables are small and are
        staged in a scratch directory, which also lets ``rows`` be derived from the table itself.
        """
        if not self.exists():
            self.overwrite(rows)
        elif self.partition_by:
            self.replace_exactly(None, rows)
        else:
            with folders.scratch(self.spark) as materialize:
                self.overwrite(materialize(rows.select(*self.layout)))
        return self.read()

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table in place, deleting the old rows before computing new ones."""
        self._save(rows, "overwrite", partitionOverwriteMode="static")

    def empty(self) -> None:
        """Truncate the table."""
        self.overwrite(self._no_rows())

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        # By default, all writes stage files under the same attempt ID. Use a random one so this
        # commit does not also publish files left behind by a killed write.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)
        }
        self._save(rows, "append", **attempt_options)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``rows``, leaving the others untouched.

        Spark commits the new partitions only after every task has succeeded.
        """
        self._save(rows, "overwrite", partitionOverwriteMode="dynamic")

    def replace_exactly(self, values: Collection[str] | None, rows: DataFrame) -> None:
        """Run :meth:`replace_partitions`, then truncate partitions in ``values`` that got no rows.

        If ``values`` is None, truncate every partition that got no rows.
        """
        self._require_own_files()
        old_fingerprints = get_partition_fingerprints({"": self})
        self.replace_partitions(rows)
        for (_, value), _ in sorted(
            old_fingerprints.items() & get_partition_fingerprints({"": self}).items()
        ):
            if values is None or value in values:
                self.empty_partition(value)

    def empty_partition(self, value: str) -> None:
        """Truncate one partition, which :meth:`replace_partitions` cannot do."""
        self._require_own_files()
        self.spark.sql(
            f"INSERT OVERWRITE {{table}} PARTITION (`{self.partition_by}` = :value) "
            "SELECT * FROM {no_rows}",
            args={"value": value or None},
            table=self._scan(),
            no_rows=self._no_rows().drop(self.partition_by),
        )

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.layout)).parquet(self.path)

    def _no_rows(self) -> DataFrame:
        columns = [
            f"CAST(NULL AS {sql_type}) AS `{name}`"
            for name, sql_type in self.layout.items()
        ]
        return self.spark.range(0).selectExpr(*columns)

    def _save(self, rows: DataFrame, mode: str, **options: str | int) -> None:
        requires_sort = self.partition_by or self.sort_by
        with _limit_split_size(rows.sparkSession) if requires_sort else nullcontext():
            self._writer(rows).mode(mode).save(self.path, **options)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        self._require_own_files()
        # Selecting the declared columns also prevents undeclared ones from being written.
        rows = rows.select(*self.layout)
        partition_columns = [self.partition_by] if self.partition_by else []
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, *self.sort_by)
        dictionary_options = [
            f"parquet.enable.dictionary#{name}" for name in HIGH_CARDINALITY_COLUMNS
        ]
        writer = rows.write.format("parquet").options(
            **dict.fromkeys(dictionary_options, False)
        )
        return writer.partitionBy(partition_columns) if partition_columns else writer

    def _require_own_files(self) -> None:
        """Raise ``ValueError`` if the path's contents do not match this table's file layout."""
        data_glob = f"{self.partition_by}=*" if self.partition_by else "part-*.parquet"
        match_count = folders.count_glob_matches(
            self.spark, f"{self.path}/{{{data_glob},[._]*}}"
        )
        if self.is_single_file() or match_count < folders.count_glob_matches(
            self.spark, f"{self.path}/*"
        ):
            raise ValueError(
                f"{self.path} holds other files than {data_glob}, so it is only read. "
                "Copy it to a new table with Table.replace."
            )


def get_partition_fingerprints(
    tables: Mapping[str, Table],
) -> dict[tuple[str, str], int]:
    """Return a fingerprint per (table name, partition) that changes whenever its files change.

    Fingerprints use only file listing metadata, so they work regardless of which tool wrote the
    files. An unpartitioned table has the single partition value ``''``.
    """

    def list_file_hashes(name: str, table: Table) -> DataFrame:
        files_df = table.spark.read.load(
            table.path, "binaryFile", recursiveFileLookup=True
        )
        partition = regexp_extract("path", rf"/{table.partition_by}=([^/]*)/[^/]*\z", 1)
        file_hash = xxhash64(
            substring_index("path", "/", -1), "length", "modificationTime"
        )
        return files_df.select(
            lit(name).alias("name"), partition.alias("part"), file_hash.alias("stamp")
        )

    listings = [
        list_file_hashes(name, table)
        for name, table in tables.items()
        if table.exists()
    ]
    if not listings:
        return {}
    fingerprints_df = (
        reduce(DataFrame.union, listings).groupBy("name", "part").agg(bit_xor("stamp"))
    )
    return {
        (
            name,
            "" if partition == _HIVE_DEFAULT_PARTITION else unquote(partition),
        ): fingerprint
        for name, partition, fingerprint in fingerprints_df.collect()
    }


def is_table(path: str) -> bool:
    """Return whether an input path refers to a Parquet table rather than source files."""
    return path.rstrip("/").endswith(".parquet")


def register_view(rows: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a temporary view, without copying data, and return the view."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


@contextmanager
def _limit_split_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's file split size at :data:`SORTED_SPLIT_BYTES`."""
    original_value = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    original_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            original_value
        )
    )
    if original_bytes <= SORTED_SPLIT_BYTES:
        yield
        return
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, SORTED_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, original_value)
