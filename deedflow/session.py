"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # High enough to broadcast a nationwide postal directory and avoid shuffling the sales.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Decoding and casting cost much more than I/O, so use small partitions even for small inputs.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A run has several hundred stages that share most generated code. Cache it to compile it once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, **conf_overrides: str) -> SparkSession:
    """Get or create a session tuned for these jobs. Their results do not depend on the tuning."""
    builder = SparkSession.builder.appName("deedflow")
    if master:
        builder = builder.master(master)
    return builder.config(map=_SPARK_CONF | conf_overrides).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so their tasks overlap, and return results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
