"""Read raw CSV or Parquet job dumps and conform them to the canonical job columns."""

from collections.abc import Sequence
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from jobmill.functions.identifiers import quoted
from jobmill.functions.times import format_timestamp
from jobmill.operators.relational import with_columns_no_pushdown
from jobmill.schema import JOB_COLUMNS, NUMERIC_COLUMNS, resolve_columns
from jobmill.session import create_small_df
from jobmill.sources.csv_files import (
    CsvLayout,
    group_by_header,
    line_fields_sql,
    list_csv_files,
)

FORMATS_BY_EXTENSION = {".csv": "csv", ".parquet": "parquet", ".pq": "parquet"}

# Types that yield the same double whether cast directly or via string, so cleaning can skip the string cast.
_EXACT_NUMBER_TYPES = {"tinyint", "smallint", "int", "bigint", "double"}

# `monotonically_increasing_id` stores the row index within a task in its lower 33 bits.
_IDS_PER_TASK = 2**33

_MULTILINE_OPTIONS = {
    # Quotes are doubled inside a quoted field, and a backslash is an ordinary character.
    "escape": '"',
    # Spark reads a quoted empty field as null unless `nullValue` is overridden. This sentinel never occurs in the data.
    "nullValue": "\n\uffff\n",
    # Ragged records are truncated or padded, but the parser fails beyond `maxColumns`, which defaults to only 20,480.
    "mode": "PERMISSIVE",
    "maxColumns": 2**20,
}


def resolve_dump_format(path: str, source_format: str | None = None) -> str:
    """Return `source_format` if given, otherwise infer the format from the file extension (case-insensitive)."""
    resolved_format = source_format or FORMATS_BY_EXTENSION.get(
        PurePosixPath(path).suffix.lower()
    )
    if resolved_format not in FORMATS_BY_EXTENSION.values():
        reason = (
            f"Unknown format {source_format!r}"
            if source_format
            else f"The extension of {path} names no format"
        )
        raise ValueError(f"{reason}; choose csv or parquet")
    return resolved_format


def read_dump(
    spark: SparkSession,
    path: str,
    source_format: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read the job columns from a dump file or a folder of dump files.

    `multiline` allows line breaks inside quoted CSV fields, but prevents files from being split across tasks.
    """
    if resolve_dump_format(path, source_format) == "parquet":
        return conform_schema(spark.read.parquet(path))
    return read_csv_records(spark, list_csv_files(spark, path), multiline).drop(
        "file_name"
    )


def read_csv_records(
    spark: SparkSession, paths: Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read the job columns from CSV files as strings, along with each record's `file_name`.

    Long records are truncated and short ones padded. Unquoted empty fields are null and quoted ones are empty strings.
    """
    parse = _parse_multiline if multiline else _parse_lines
    return reduce(
        DataFrame.unionByName,
        (parse(spark, layout) for layout in group_by_header(spark, paths)),
    )


def _parse_lines(spark: SparkSession, layout: CsvLayout) -> DataFrame:
    """Parse CSV in one text scan, since Spark's CSV reader drops whitespace-only lines and fails on very wide ones."""
    lines = _read_one_split_per_task(spark, layout.paths).selectExpr(
        "*",
        f"split_start = 0 AND monotonically_increasing_id() % {_IDS_PER_TASK} = 0 AS is_header",
    )
    records = with_columns_no_pushdown(
        lines.filter("NOT is_header AND value <> ''"),
        fields=line_fields_sql(quoted_empty="''"),
    )
    columns = (
        f"get(fields, {index}) AS {name}"
        for name, index in layout.places(JOB_COLUMNS).items()
    )
    return records.selectExpr("file_name", *columns)


def _read_one_split_per_task(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines with their `file_name` and `split_start`, ensuring a file's first line is its task's first row.

    Spark packs small files into one task unless `openCostInBytes` is as large as `maxPartitionBytes`. A scan keeps the
    configuration of the session that created it, so the open cost is set in a cloned session.
    """
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    cloned_session.conf().unset("spark.sql.files.maxPartitionNum")
    reader = spark.read
    reader._jreader = cloned_session.read()
    lines = reader.text(paths).selectExpr(
        "value", "_metadata.file_name", "_metadata.file_block_start AS split_start"
    )
    # A union inherits the session of its left side, so the rest of the query uses the original configuration.
    return create_small_df(
        spark, [], "value string, file_name string, split_start bigint"
    ).union(lines)


def _parse_multiline(spark: SparkSession, layout: CsvLayout) -> DataFrame:
    schema = ", ".join(f"field_{index} string" for index in range(len(layout.header)))
    records = spark.read.options(**_MULTILINE_OPTIONS).csv(
        layout.paths, schema, header=True, multiLine=True
    )
    columns = (
        f"field_{index} AS {name}" for name, index in layout.places(JOB_COLUMNS).items()
    )
    return records.selectExpr("_metadata.file_name", *columns)


def conform_schema(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the columns in `keep`, followed by the job columns under their canonical names.

    Numeric job columns keep their type if it is an integer type or double. All other job columns are cast to string.
    """
    dtypes = dict(raw_df.dtypes)

    def build_column_sql(name: str, source: str) -> str:
        keeps_type = name in keep or (
            name in NUMERIC_COLUMNS and dtypes[source] in _EXACT_NUMBER_TYPES
        )
        return f"{quoted(source) if keeps_type else _cast_to_string_sql(source, dtypes[source])} AS {quoted(name)}"

    columns = resolve_columns(raw_df.columns, (*keep, *JOB_COLUMNS))
    return raw_df.selectExpr(
        *(build_column_sql(name, source) for name, source in columns.items())
    )


def cast_columns_to_string(jobs: DataFrame) -> DataFrame:
    """Cast all columns to string so that dumps with different types can be appended. Doubles round-trip exactly."""
    return jobs.selectExpr(
        *(
            f"{_cast_to_string_sql(name, data_type)} AS {quoted(name)}"
            for name, data_type in jobs.dtypes
        )
    )


def _cast_to_string_sql(column: str, data_type: str) -> str:
    return (
        format_timestamp(quoted(column))
        if data_type == "timestamp"
        else f"string({quoted(column)})"
    )
