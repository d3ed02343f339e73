"""Helpers for accessing the executors' shared file system and materializing DataFrames on it."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Materializer = Callable[[DataFrame], DataFrame]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No such file or folder: {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path's fully qualified URI, for use by non-Spark readers."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory set by ``spark.checkpoint.dir``."""
    return f"{_scratch_root(spark).rstrip('/')}/deedflow-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame by writing it to shared storage and reading it back.

    The result is computed only once, survives executor loss, and has an on-disk size that Spark
    uses to decide whether to broadcast it. The returned DataFrame may be read at any later time,
    so its files are kept until the application exits.
    """
    scratch_dir = new_scratch_path(df.sparkSession)
    materialized_df = _materialize_at(df, scratch_dir)
    file_system, hadoop_path = _get_fs_and_path(df.sparkSession, scratch_dir)
    file_system.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`stored` whose files are deleted when the context exits."""
    scratch_dir = new_scratch_path(spark)
    file_system, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield lambda df: _materialize_at(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        file_system.delete(hadoop_path, True)


def _materialize_at(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _process_temp_dir()


@cache
def _process_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="deedflow-")).as_uri()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
