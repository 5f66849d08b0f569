"""Readers for the standard tables in a data directory, each a Parquet file or directory named `<table>.parquet`.

- `job_dump`: the raw dump, with every column stored as a string.
- `job_delta`: a later, typed export with sequence number `rec_no`.
- `csv_lines`: monthly CSV exports, one row per `file_name` and `line_no`.
- `job_archive`: an earlier monthly release with sequential labels, keyed by `row_id`.
- `label_map`: the label maps used for that release.
- `text_vectors`: embeddings from earlier encoder runs.
"""

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators.cleaning import clean
from jobmill.sources.dumps import conform_schema
from jobmill.sources.unpack import unpack_text_files
from jobmill.storage.workspace import Workspace

# Public salts that make the queries' labels reproducible. They are not secure; real releases need a secret salt.
EXAMPLE_SALT = "test-salt"
NEXT_EXAMPLE_SALT = "next-salt"


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_archive")


def read_cleaned_jobs(
    spark: SparkSession, data_dir: str, table_name: str = "job_dump"
) -> DataFrame:
    """Read and clean the dump or the delta export, returning only valid jobs."""
    return clean(conform_schema(read_table(spark, data_dir, table_name)))


def unpack_csv_exports(data_dir: str, workspace: Workspace) -> str:
    """Write the monthly exports as CSV files to the workspace's `exports` directory and return its path."""
    return unpack_text_files(
        read_table(workspace.spark, data_dir, "csv_lines"), workspace, "exports"
    )
