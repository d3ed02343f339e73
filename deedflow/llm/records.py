"""Store token ids as length-delimited records, with an offset index for shuffled reads.

A dataset is a directory containing ``data/part-*.records`` (see :mod:`~deedflow.llm.framing` for
the record format) and the Parquet table ``index``. The index is written last, so its presence marks
the dataset as complete. Tasks open the files through pyarrow, so the directory must be on a file
system that both pyarrow and Spark support: a shared mount, HDFS, S3 or GCS.
"""

import dataclasses
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    spark_partition_id,
    xxhash64,
)

from deedflow.llm import arrays, framing
from deedflow.llm.frames import select_keyed_text
from deedflow.llm.tokens import Encoder
from deedflow.operators.joins import lookup
from deedflow.sources import folders

_INDEX_SCHEMA = "record long, doc_id long, start long, n_tokens long, offset long, length long, shard int"
_ENCODE_BATCH_BYTES = 2**22
_READ_BATCH_BYTES = 2**22


@dataclasses.dataclass(frozen=True)
class TokenRecords:
    """A dataset of tokenized documents stored at ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls, docs: DataFrame, path: str, tokenizer_file: str, end_id: int
    ) -> "TokenRecords":
        """Write one record per row: the token ids of its full text, followed by ``end_id``.

        Records are globally sorted by ascending ``doc_id``, with nulls last and ties broken by text
        hash. Null text is treated as empty, and empty input produces an empty index. ``path`` must
        not already exist. ``tokenizer_file`` is read on the driver and broadcast to the executors.
        """
        spark = docs.sparkSession
        if folders.exists(spark, path):
            raise FileExistsError(f"{path} exists already")
        if not 0 <= end_id < 2**31:
            raise ValueError("end_id must fit a non-negative 32-bit integer")
        dataset = cls(spark, path.rstrip("/"))
        data_uri = dataset._data_uri()
        definition = Path(tokenizer_file).read_text("utf-8")
        tokenizer = spark.sparkContext.broadcast({"definition": definition})

        sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
        # Including the source partition id lets duplicate rows span range partitions, limiting skew.
        sorted_docs = (
            select_keyed_text(docs, spark_partition_id().alias("origin"))
            .repartitionByRange(*sort_keys, "origin")
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "text")
        )
        entries = sorted_docs.mapInArrow(
            lambda batches: _write_shard(batches, data_uri, tokenizer, end_id),
            _INDEX_SCHEMA,
        )
        with folders.scratch(spark) as materialize:
            _add_global_offsets(materialize(entries)).write.parquet(
                f"{dataset.path}/index"
            )
        return dataset

    def index(self) -> DataFrame:
        """Return the index, with one row per record.

        The columns are the zero-based ``record`` number, ``doc_id``, ``start`` (the total token
        count of all preceding records), ``n_tokens``, and the record's location: ``shard``, byte
        ``offset`` and ``length``.
        """
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def shuffled(self, seed: int) -> DataFrame:
        """Return the index shuffled deterministically by ``seed``, without moving token data."""
        return self.index().orderBy(xxhash64("record", lit(seed)), "record")

    def read(self, entries: DataFrame | None = None, packed: bool = False) -> DataFrame:
        """Read ``record``, ``start``, ``doc_id`` and ``ids`` for index entries, preserving order.

        ``doc_id`` and ``ids`` come from the shard files, and a checksum mismatch fails the job.
        ``ids`` is an array, or the bytes of little-endian 32-bit integers if ``packed`` is true.
        """
        entries = self.index() if entries is None else entries
        data_uri = self._data_uri()
        return entries.select(
            "record", "start", "shard", "offset", "length"
        ).mapInArrow(
            lambda batches: _read_entries(batches, data_uri, packed),
            f"record long, start long, doc_id long, ids {'binary' if packed else 'array<int>'}",
        )

    def _data_uri(self) -> str:
        return re.sub(
            "^s3[an]:", "s3:", folders.qualified_uri(self.spark, f"{self.path}/data")
        )


def _add_global_offsets(entries: DataFrame) -> DataFrame:
    """Make ``record`` and ``start`` global by adding the totals of all preceding shards."""
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_offsets = (
        entries.groupBy("shard")
        .agg(count("*").alias("records"), F.sum("n_tokens").alias("tokens"))
        .select(
            "shard",
            *(
                F.sum(name).over(preceding_shards).alias(name)
                for name in ("records", "tokens")
            ),
        )
        .fillna(0)
    )
    return lookup(entries, shard_offsets, ["shard"]).select(
        (col("record") + col("records")).alias("record"),
        "doc_id",
        (col("start") + col("tokens")).alias("start"),
        *("n_tokens", "offset", "length", "shard"),
    )


def _shard_path(data_dir: str, shard: int) -> str:
    return f"{data_dir}/part-{shard:08d}.records"


def _get_worker_encoder(tokenizer: Broadcast) -> Encoder:
    """Return the encoder shared by a worker's tasks, cached in its copy of the broadcast value."""
    if "encoder" not in tokenizer.value:
        # Each task has one core, so the tokenizer's own threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    return tokenizer.value["encoder"]


@contextmanager
def _open_atomic_shard_writer(
    uri: str, shard: int, attempt_id: int
) -> Iterator[pa.NativeFile]:
    """Open a hidden temp file that is renamed to the shard on success and deleted on failure."""
    fs, data_dir = pyarrow.fs.FileSystem.from_uri(uri)
    fs.create_dir(data_dir)
    temp_path = f"{data_dir}/.attempt-{attempt_id}"
    out = fs.open_output_stream(temp_path, buffer_size=2**20)
    try:
        with out:
            yield out
        fs.move(temp_path, _shard_path(data_dir, shard))
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, tokenizer: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a shard file and yield its index entries with shard-local offsets.

    Each task attempt writes to its own hidden temp file and renames it on completion. All attempts
    produce identical bytes, so the write is idempotent regardless of which finishes last.
    """
    batches = arrays.split_batches(batches, _ENCODE_BATCH_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    task = TaskContext.get()
    encoder = _get_worker_encoder(tokenizer)
    n_records = n_tokens = 0
    with _open_atomic_shard_writer(
        uri, task.partitionId(), task.taskAttemptId()
    ) as out:
        for batch in chain([first_batch], batches):
            entries, doc_ids = [], batch["doc_id"].to_pylist()
            for doc_id, ids in zip(doc_ids, encoder.encode(batch["text"]), strict=True):
                record = framing.pack(doc_id, np.append(ids, np.uint32(end_id)))
                entries.append(
                    (n_records, doc_id, n_tokens, len(ids) + 1, out.tell(), len(record))
                )
                out.write(record)
                n_records, n_tokens = n_records + 1, n_tokens + len(ids) + 1
            columns = [
                pa.array(column, pa.int64()) for column in zip(*entries, strict=True)
            ]
            shard = np.full(len(entries), task.partitionId(), np.int32)
            yield pa.record_batch([*columns, shard], names=_INDEX_SCHEMA.split()[::2])


def _read_entries(
    batches: Iterator[pa.RecordBatch], uri: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    fs, data_dir = pyarrow.fs.FileSystem.from_uri(uri)
    for batch in batches:
        for chunk in arrays.chunk_by_weight(
            batch["length"].to_numpy(), _READ_BATCH_BYTES
        ):
            entries = batch[chunk]
            doc_ids, sequences = zip(
                *_fetch_records(fs, data_dir, entries), strict=True
            )
            ids = np.concatenate(sequences, dtype="<i4")
            offsets = arrays.lengths_to_offsets(
                [len(sequence) for sequence in sequences]
            )
            if packed:
                ids = arrays.from_byte_buffers(ids, offsets * ids.itemsize, pa.binary())
            else:
                ids = arrays.to_list_array(ids, offsets)
            columns = {name: entries[name] for name in ("record", "start")}
            yield pa.record_batch(
                columns | {"doc_id": pa.array(doc_ids, pa.int64()), "ids": ids}
            )


def _fetch_records(
    fs: pyarrow.fs.FileSystem, data_dir: str, entries: pa.RecordBatch
) -> list[tuple]:
    """Read and unpack the entries' records. Each shard is opened once and read in offset order."""
    columns = (entries[name].to_pylist() for name in ("shard", "offset", "length"))
    locations = list(zip(*columns, strict=True))
    records = {}
    for shard, shard_locations in groupby(
        sorted(set(locations)), key=lambda location: location[0]
    ):
        with fs.open_input_file(_shard_path(data_dir, shard)) as source:
            for _, offset, length in shard_locations:
                try:
                    records[shard, offset] = framing.unpack(
                        source.read_at(length, offset)
                    )
                except ValueError as error:
                    error.add_note(
                        f"At byte {offset} of {_shard_path(data_dir, shard)}"
                    )
                    raise
    return [records[shard, offset] for shard, offset, _ in locations]
