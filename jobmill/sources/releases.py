"""Read and write published datasets: one table in arrival order, or a folder with one Parquet entry per month."""

import re
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators.ordering import with_row_number_across_chunks
from jobmill.operators.relational import lookup_join, with_columns
from jobmill.schema import JOB_COLUMNS, PUBLISHED_COLUMN_NAMES
from jobmill.storage.files import HadoopFileSystem, escape_glob
from jobmill.storage.sinks import write_table
from jobmill.storage.workspace import checkpoint

# The monthly files of a release are named YY_MM.parquet.
_MONTHLY_FILE_PATTERN = re.compile(r"\d\d_\d\d\.parquet")
FILE_MONTH = "left(file_name, 5)"

# Upper bound on lines per file, so row IDs from different exports never collide.
_LINES_PER_EXPORT = 2**40


def with_internal_column_names(df: DataFrame) -> DataFrame:
    """Rename published columns to the library's internal names."""
    return df.withColumnsRenamed(
        {published: internal for internal, published in PUBLISHED_COLUMN_NAMES.items()}
    )


def read_release(spark: SparkSession, path: str) -> DataFrame:
    """Read a published dataset with internal column names."""
    return with_internal_column_names(spark.read.parquet(path))


def read_monthly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's .parquet files or subfolders as one DataFrame, with each row's entry name in `file_name`."""
    fs = HadoopFileSystem(spark)
    entries = [
        entry
        for entry in fs.entries(folder)
        if entry.name.endswith(".parquet") and not entry.is_hidden
    ]
    if not entries:
        raise FileNotFoundError(f"{folder} holds no .parquet entry")
    depth = urlsplit(fs.qualified(folder)).path.rstrip("/").count("/")
    entry_name = f"regexp_extract(_metadata.file_path, '^[^:]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/([^/]+)')"
    df = spark.read.parquet(*(escape_glob(entry.path) for entry in entries))
    release = (
        df.selectExpr("*", f"{entry_name} AS _entry")
        .drop("file_name")
        .withColumnRenamed("_entry", "file_name")
    )
    return with_internal_column_names(release)


def read_monthly_release(spark: SparkSession, path: str) -> DataFrame:
    """Read a monthly release with the `file_name` and `row_id` columns that experiments rely on.

    Accepts a folder of YY_MM.parquet entries, a table partitioned by `ym` or a table with a `file_name` column.
    A missing `row_id` is derived from the export file and line number, falling back to a hash of the job columns, so
    that tie-breaking is deterministic across runs.
    """
    has_monthly_files = any(
        _MONTHLY_FILE_PATTERN.fullmatch(entry.name)
        for entry in HadoopFileSystem(spark).entries(path)
    )
    release = (read_monthly_files if has_monthly_files else read_release)(spark, path)
    if (
        "row_id" not in release.columns
        and {"file_name", "line_no"} <= set(release.columns)
        and not has_monthly_files
    ):
        exports = release.select("file_name").distinct()
        export_ranks = with_columns(
            exports, _place="row_number() OVER (PARTITION BY 0 ORDER BY file_name)"
        )
        ranked_df = lookup_join(release, checkpoint(export_ranks), ["file_name"])
        release = with_columns(
            ranked_df, row_id=f"_place * {_LINES_PER_EXPORT}L + line_no"
        ).drop("_place")
    if "ym" in release.columns and not has_monthly_files:
        release = with_columns(release, file_name="concat(ym, '.parquet')")
    if "row_id" not in release.columns:
        hash_columns = [name for name in JOB_COLUMNS if name in release.columns]
        release = with_columns(release, row_id=f"xxhash64({', '.join(hash_columns)})")
    return release


def write_in_arrival_order(
    jobs: DataFrame, path: str, tie_break: str = "row_id"
) -> DataFrame:
    """Write jobs globally sorted by `adt` and `tie_break`, so that file name order matches the sort order."""
    return write_table(jobs.orderBy("adt", tie_break), path)


def with_written_order(df: DataFrame) -> DataFrame:
    """Add `written_no` to a Parquet scan: the one-based row number within each folder, with files in name order."""
    indexed_df = df.selectExpr(
        "*",
        "left(_metadata.file_path, length(_metadata.file_path) - length(_metadata.file_name)) AS _folder",
        "_metadata.file_name AS _chunk",
        "_metadata.row_index AS _position",
    )
    return with_row_number_across_chunks(
        indexed_df, ["_folder"], "written_no", start=1
    ).drop("_folder")
