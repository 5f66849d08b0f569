"""Read monthly CSV exports, numbering and classifying every line."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from jobmill.functions.identifiers import quoted
from jobmill.functions.numbers import is_bigint_text, is_number
from jobmill.operators.ordering import with_row_number_across_chunks
from jobmill.operators.relational import aggregate, with_columns
from jobmill.sources.csv_files import (
    CsvLayout,
    group_by_header,
    line_fields_sql,
    list_csv_files,
)
from jobmill.storage.workspace import Workspace

IS_RECORD = "line_kind IN ('whole', 'short')"

# Exports are named data_YYYY_MM_NN.csv.
_EXPORT_MONTH = "substring(file_name, 8, 5)"


def read_export_lines(
    folder: str, workspace: Workspace, job_columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the lines of all .csv files in a folder. See `read_export_files` for the output columns."""
    return read_export_files(
        list_csv_files(workspace.spark, folder), workspace, job_columns
    )


def read_export_files(
    paths: Sequence[str], workspace: Workspace, job_columns: Sequence[str] | None
) -> DataFrame:
    """Read every line of the CSV files, with its `file_name`, `ym`, `line_no`, `line_kind` and fields as strings.

    `line_kind` is `header`, `blank`, `short` (padded with nulls), `whole` or `long`; only short and whole lines count
    as records. Empty fields are null even when quoted. The fields are the given job columns, or all header columns if
    `job_columns` is None. Files are split across tasks, parsed once and staged in the workspace.
    """
    spark = workspace.spark
    layouts = group_by_header(spark, paths)
    scans = [_parse_export_lines(spark, layout, job_columns) for layout in layouts]
    parsed_df = workspace.stage(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), scans
        )
    )
    lines = with_row_number_across_chunks(parsed_df, ["file_name"], "line_no", start=1)
    return with_columns(
        lines, line_kind="if(line_no = 1, 'header', line_kind)", ym=_EXPORT_MONTH
    )


def filter_accepted_records(lines: DataFrame) -> DataFrame:
    """Keep only the lines that count as records (`whole` or `short`)."""
    return lines.filter(IS_RECORD).drop("line_kind")


def build_line_ledger(lines: DataFrame) -> DataFrame:
    """Count accepted, skipped, blank and short lines, and records with a null user, per export file."""
    return aggregate(
        lines,
        ["file_name", "ym"],
        accepted=f"count_if({IS_RECORD})",
        skipped="count_if(line_kind = 'long')",
        blank="count_if(line_kind = 'blank')",
        short_records="count_if(line_kind = 'short')",
        null_users=f"count_if({IS_RECORD} AND usr IS NULL)",
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all record values, per export file and header column."""
    fields = lines.filter(f"line_kind = 'header' OR {IS_RECORD}").drop("line_no", "ym")
    cells = fields.unpivot(
        ["file_name", "line_kind"], None, "column_name", "text"
    ).filter("text IS NOT NULL")
    type_rank_sql = f"""CASE
        WHEN line_kind = 'header' THEN 0
        WHEN {is_bigint_text("text")} THEN 1
        WHEN {is_number("text")} THEN 2
        ELSE 3 END"""
    return aggregate(
        with_columns(cells, kind=type_rank_sql),
        ["file_name", "column_name"],
        filled="count_if(kind > 0)",
        non_numbers="count_if(kind = 3)",
        inferred_type="array('empty', 'bigint', 'double', 'string')[max(kind)]",
    )


def _parse_export_lines(
    spark: SparkSession, layout: CsvLayout, job_columns: Sequence[str] | None
) -> DataFrame:
    lines = spark.read.text(layout.paths).selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS _chunk",
        "monotonically_increasing_id() AS _position",
        f"{line_fields_sql(quoted_empty='NULL')} AS fields",
        "value = '' AS is_blank",
    )
    return lines.selectExpr(
        "file_name",
        "_chunk",
        "_position",
        f"""CASE WHEN is_blank THEN 'blank'
                 WHEN size(fields) < {len(layout.header)} THEN 'short'
                 WHEN size(fields) > {len(layout.header)} THEN 'long'
                 ELSE 'whole' END AS line_kind""",
        *(
            f"get(fields, {index}) AS {quoted(name)}"
            for name, index in layout.places(job_columns).items()
        ),
    )
