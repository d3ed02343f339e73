"""File stream sources, plus configuration and state management for streaming jobs."""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from deedflow.schemas import WORKBOOK_FILES, to_ddl
from deedflow.sources import folders
from deedflow.sources.tables import Table, is_table
from deedflow.sources.workbooks import read_landed_files


@dataclass(frozen=True)
class StreamConfig:
    """State directory and trigger interval for a streaming job.

    ``state`` must be on shared storage; a job restarted with the same directory resumes from its
    checkpoint. Without an ``interval`` such as ``"1 hour"``, the job processes all available data
    and stops.
    """

    state: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with the configured trigger and checkpoint location."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.state}/checkpoint"
        )

    def each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query.

        ``process_batch`` must tolerate a replay of the last micro-batch after a restart.
        """
        return self.start(stream_df.writeStream.foreachBatch(process_batch))

    def ledger(
        self,
        name: str,
        template_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        sort_by: Sequence[str] = (),
    ) -> "Ledger":
        """Return a ledger in the state directory for rows with the schema of ``template_df``."""
        schema = {**dict(template_df.dtypes), "batches": "bigint"}
        table = Table(
            template_df.sparkSession,
            f"{self.state}/{name}",
            schema,
            "batches",
            tuple(sort_by),
        )
        return Ledger(table, merge)

    def memo(self, name: str, template_df: DataFrame, batch_id: int) -> Table:
        """Return a table for this batch's recovery state, deleting that of earlier batches."""
        spark = template_df.sparkSession
        schema = dict(template_df.dtypes)
        memo_dir = f"{self.state}/memos"
        if not folders.exists(spark, f"{memo_dir}/batch_id={batch_id}"):
            Table(spark, memo_dir, {**schema, "batch_id": "bigint"}, "batch_id").empty()
        return Table(spark, f"{memo_dir}/batch_id={batch_id}/{name}", schema)


@dataclass(frozen=True)
class Ledger:
    """A state table that accumulates micro-batch results and is idempotent on replay.

    Partitions are compacted following a binary counter: after 13 batches, partition 8 holds
    batches 1-8, partition 12 holds 9-12 and partition 13 holds the last. This keeps the partition
    count and the rewrites per row logarithmic in the number of batches. A partition that was
    compacted into another is retained for one more batch, because a replay would need it.
    """

    table: Table
    merge: Callable[[DataFrame], DataFrame]

    def before(self, batch_id: int) -> DataFrame:
        """Return the state from batches before ``batch_id``, merged within each partition."""
        self.table.create_if_absent()
        return self._read(_partition_ids_after_batches(batch_id))

    def record(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch's rows and return the state up to and including that batch."""
        self.table.create_if_absent()
        active_ids = _partition_ids_after_batches(batch_id)
        for partition_id in _partition_ids_after_batches(batch_id - 1) - active_ids:
            self.table.empty_partition(str(partition_id))
        merged_df = self.merge(
            batch_df.unionByName(
                self._read(active_ids - _partition_ids_after_batches(batch_id + 1))
            )
        )
        self.table.replace_partitions(
            merged_df.withColumn("batches", lit(batch_id + 1))
        )
        return self._read(_partition_ids_after_batches(batch_id + 1))

    def _read(self, partition_ids: set[int]) -> DataFrame:
        return self.table.read_partitions(sorted(partition_ids)).drop("batches")


def _partition_ids_after_batches(num_batches: int) -> set[int]:
    return {
        num_batches >> bit << bit for bit in range(max(num_batches, 0).bit_length())
    }


def read_table_stream(table: Table, files_per_batch: int | None = None) -> DataFrame:
    """Stream a table's rows as its Parquet files arrive."""
    return _scan(table, files_per_batch).select(*table.layout)


def read_workbook_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream XLSX files from a landing directory or a table of file contents.

    Each file path is read only once, so a corrected file needs a new name or directory.
    """
    if is_table(path):
        return _scan(Table(spark, path, WORKBOOK_FILES), files_per_batch)
    reader = _stream_reader(spark, files_per_batch).schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return read_landed_files(reader, path)


def _scan(table: Table, files_per_batch: int | None) -> DataFrame:
    path = table.path
    if table.is_single_file():
        # The file stream source accepts a directory or a glob pattern, but not a single file.
        directory, name = posixpath.split(path)
        path = posixpath.join(directory, f"{{{name}}}")
    return (
        _stream_reader(table.spark, files_per_batch)
        .schema(to_ddl(table.layout))
        .parquet(path)
    )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark skips files modified more than a week before the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
