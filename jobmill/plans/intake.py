"""Ingestion jobs that conform and clean raw dumps and exports before publishing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from jobmill.functions.identifiers import quoted
from jobmill.operators.changes import union_by_name
from jobmill.operators.cleaning import clean, get_rejected_rows
from jobmill.operators.profiling import classify_columns
from jobmill.schema import JOB_COLUMNS, JUNK_COLUMNS, resolve_columns
from jobmill.session import run_concurrently
from jobmill.sources.dumps import cast_columns_to_string, conform_schema, read_dump
from jobmill.sources.exports import (
    filter_accepted_records,
    build_line_ledger,
    read_export_lines,
)
from jobmill.storage.files import HadoopFileSystem
from jobmill.storage.sinks import write_table
from jobmill.storage.workspace import Workspace, checkpoint


def conform_dumps(
    spark: SparkSession, dumps: Mapping[str, str], source_format: str | None = None
) -> DataFrame:
    """Cast all columns to string and union the dumps by column name, recording each row's dump in `source_table`."""
    string_dfs = {
        name: cast_columns_to_string(read_dump(spark, path, source_format))
        for name, path in dumps.items()
    }
    return union_by_name(string_dfs, "source_table")


def quarantine_invalid_rows(
    raw: DataFrame, valid_path: str, rejected_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write a dump's valid jobs with typed columns, and its rejected rows with all columns and a rejection reason.

    Returns both tables, read back from storage.
    """
    HadoopFileSystem(raw.sparkSession).require_apart(valid_path, rejected_path)
    job_columns = resolve_columns(raw.columns, JOB_COLUMNS).values()
    with_all_columns = conform_schema(
        raw, keep=[name for name in raw.columns if name not in job_columns]
    )
    valid, rejected = run_concurrently(
        raw.sparkSession,
        lambda: write_table(clean(conform_schema(raw)), valid_path),
        lambda: write_table(get_rejected_rows(with_all_columns), rejected_path),
    )
    return valid, rejected


def drop_unused_columns(
    raw: DataFrame, output_path: str, junk_cols: Sequence[str] = JUNK_COLUMNS
) -> DataFrame:
    """Drop junk and all-null columns, write the dump if any columns remain, and return each column's classification."""
    classifications = checkpoint(classify_columns(raw, junk_cols))
    retained_cols = {
        row.column_name for row in classifications.filter("verdict = 'kept'").collect()
    }
    if retained_cols:
        write_table(
            raw.selectExpr(
                *(quoted(name) for name in raw.columns if name in retained_cols)
            ),
            output_path,
        )
    return classifications


def load_exports(spark: SparkSession, input_dir: str, output_path: str) -> DataFrame:
    """Write the accepted records of CSV exports with their source file and line number, and return the line ledger."""
    HadoopFileSystem(spark).require_apart(input_dir, output_path)
    with Workspace(spark) as workspace:
        lines = read_export_lines(input_dir, workspace)
        _, ledger = run_concurrently(
            spark,
            lambda: write_table(filter_accepted_records(lines), output_path),
            lambda: checkpoint(build_line_ledger(lines)),
        )
    return ledger
