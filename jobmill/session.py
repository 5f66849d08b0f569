"""SparkSession configuration and execution helpers."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Adaptive query execution splits skewed partitions: hot keys in joins and large months in writes.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

RECOMMENDED_SETTINGS = SKEW_SETTINGS | {
    # Compress checkpoints and clean them up once they are no longer referenced.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep streaming state on disk instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Cut query overhead: skip call-site tracing, share a class loader, and list up to ~10 years of months on the driver.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("jobmill").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_or_create_session() -> SparkSession:
    """Return the active session with the skew settings applied, or create one with all recommended settings."""
    if SparkSession.getActiveSession() is None:
        return build_session()
    return SparkSession.builder.config(map=SKEW_SETTINGS).getOrCreate()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising, so the caller can safely clean up afterwards.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)
