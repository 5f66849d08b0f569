"""Parquet writers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from jobmill.storage.files import HadoopFileSystem
from jobmill.storage.workspace import Workspace

# Use Zstd, and keep row groups small so that readers can skip them using column statistics.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.row.count.limit": "64000"}

_NUM_SALT_BUCKETS = 8


def repartition_for_write(rows: DataFrame, column: str) -> DataFrame:
    """Repartition rows for a write partitioned by `column`, avoiding both small files and skewed tasks.

    Rows are salted by their input partition ID, which spreads a hot key without fragmenting a small input. Adaptive
    query execution splits any partition that is still too large.
    """
    salted_df = rows.selectExpr(
        "*", f"spark_partition_id() % {_NUM_SALT_BUCKETS} AS _salt"
    )
    return salted_df.hint("rebalance", column, "_salt").drop("_salt")


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an append-mode Parquet writer with the options shared by all stored tables."""
    return rows.write.format("parquet").options(**PARQUET_OPTIONS).mode("append")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything but previous Spark output, so that a typo cannot replace unrelated data."""
    for entry in HadoopFileSystem(spark).entries(path):
        if not (
            entry.is_hidden
            or (
                "=" in entry.name if entry.is_folder else entry.name.startswith("part-")
            )
        ):
            raise FileExistsError(f"Refusing to write a table over {entry.path}")


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    shelf: str | None = None,
) -> DataFrame:
    """Write rows as a Parquet table at `path` and return a DataFrame that reads from it.

    An existing version stays in place until the new one is complete, then moves to the backup directory `shelf`.
    """
    spark = rows.sparkSession
    fs = HadoopFileSystem(spark)
    writer = parquet_writer(rows).partitionBy(*partition_by)
    if fs.entries(path):
        require_replaceable(spark, path)
        with Workspace(spark, fs.parent(path)) as staging:
            writer.save(staging / "table")
            fs.set_aside(path, shelf)
            fs.rename(staging / "table", path)
    else:
        writer.save(path)
    return spark.read.schema(rows.schema).parquet(path)
