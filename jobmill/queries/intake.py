"""Queries for ingesting and cleaning raw dumps and CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators import audits, cleaning, profiling
from jobmill.operators.distributions import with_arrival_month
from jobmill.operators.features import FEATURES, with_features
from jobmill.plans import intake
from jobmill.queries import sql_fragments as sql
from jobmill.queries.tables import (
    read_cleaned_jobs,
    unpack_csv_exports,
    read_table,
    table_path,
)
from jobmill.schema import JOB_COLUMNS, ColumnRole, get_columns_by_role
from jobmill.sources.dumps import conform_schema, read_dump
from jobmill.sources.exports import infer_types, read_export_lines
from jobmill.storage.workspace import Workspace


def read_csv_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV job columns as strings, including ragged records and distinguishing empty from missing fields."""
    return read_dump(spark, unpack_csv_exports(data_dir, Workspace(spark)), "csv")


READ_CSV_DUMP_SQL = f"SELECT {sql.JOB_COLUMNS_SQL} FROM {sql.DUMP_RECORDS}"


def read_csv_skip_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports, skipping records with too many fields, and return each file's line counts by status."""
    workspace = Workspace(spark)
    return intake.load_exports(
        spark, unpack_csv_exports(data_dir, workspace), workspace / "records"
    )


READ_CSV_SKIP_BAD_SQL = f"""
    SELECT file_name, file_name[8:12] AS ym,
        count(*) FILTER (is_record AND len(fields) <= 43) AS accepted,
        count(*) FILTER (is_record AND len(fields) > 43) AS skipped,
        count(*) FILTER (line_text = '') AS blank,
        count(*) FILTER (is_record AND len(fields) < 43) AS short_records,
        count(*) FILTER (is_record AND len(fields) <= 43 AND coalesce(fields[2], '') = '') AS null_users
    FROM (SELECT *, line_no > 1 AND line_text <> '' AS is_record FROM {sql.CSV_FIELDS})
    GROUP BY ALL"""


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export to reveal schema drift and unused columns."""
    workspace = Workspace(spark)
    return infer_types(
        read_export_lines(unpack_csv_exports(data_dir, workspace), workspace)
    )


INFER_CSV_TYPES_SQL = f"""
    WITH cells AS (
        SELECT file_name, line_no, unnest(fields) AS cell, generate_subscripts(fields, 1) AS place
        FROM {sql.CSV_FIELDS} WHERE len(fields) <= 43)
    SELECT file_name, header.cell AS column_name,
        count(body.cell) AS filled,
        count(body.cell) - count({sql.parse_double_sql("body.cell")}) AS non_numbers,
        CASE WHEN filled = 0 THEN 'empty'
             WHEN count(try_cast(regexp_extract(body.cell, '^[+-]?[0-9]+$') AS BIGINT)) = filled THEN 'bigint'
             WHEN non_numbers = 0 THEN 'double'
             ELSE 'string' END AS inferred_type
    FROM (FROM cells WHERE line_no = 1) AS header
    LEFT JOIN (FROM cells WHERE line_no > 1 AND cell <> '') AS body USING (file_name, place)
    GROUP BY file_name, header.cell"""


def conform_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the text dump and the typed export to a common all-string schema, without cleaning them."""
    return intake.conform_dumps(
        spark, {name: table_path(data_dir, name) for name in ("job_dump", "job_delta")}
    )


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the dump without junk and all-null columns, and report whether each column was kept or dropped."""
    return intake.drop_unused_columns(
        read_table(spark, data_dir, "job_dump"), Workspace(spark) / "dump"
    )


DROP_EMPTY_COLUMNS_SQL = """
    SELECT *,
        CASE WHEN column_name IN ('ermsg', 'fjprofiler', 'elpl_1') THEN 'junk'
             WHEN filled = 0 THEN 'empty' ELSE 'kept' END AS verdict
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM job_dump) ON COLUMNS(*) INTO NAME column_name VALUE filled)"""


def clean_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump's jobs that ran and have parseable numeric fields, cast to their target types."""
    return read_cleaned_jobs(spark, data_dir)


CLEAN_JOBS_SQL = f"SELECT * FROM {sql.VALID_DUMP}"


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected rows separately, and return the first validation error for each rejected row."""
    workspace = Workspace(spark)
    dump_df = read_table(spark, data_dir, "job_dump")
    _, rejected_df = intake.quarantine_invalid_rows(
        dump_df, workspace / "kept", workspace / "quarantine"
    )
    return rejected_df.select(
        "jid", "adt", "column_name", "reason", "raw_value", "faults"
    )


_FAULTS = f"""
    jobs AS MATERIALIZED (
        SELECT *, row_number() OVER () AS job, if(adt <> '' AND adt NOT LIKE '1970%', {sql.MONTH}, 'unknown') AS ym
        FROM {sql.DUMP}),
    faults AS (
        SELECT job, ym, column_name, raw_value,
            CASE WHEN coalesce(raw_value, '') = '' THEN 'missing'
                 WHEN column_name IN ('adt', 'sdt', 'edt') THEN if(raw_value LIKE '1970%', 'epoch', NULL)
                 WHEN {sql.parse_double_sql("raw_value")} IS NULL THEN 'not_a_number'
                 WHEN column_name IN {get_columns_by_role(ColumnRole.INTEGER)} AND {sql.parse_integer_sql("raw_value")} IS NULL
                     THEN 'not_an_integer' END AS reason,
            count(*) OVER (PARTITION BY job)::INTEGER AS faults
        FROM jobs UNPIVOT INCLUDE NULLS
            (raw_value FOR column_name IN ({", ".join(get_columns_by_role(ColumnRole.TIME, ColumnRole.INTEGER, ColumnRole.FLOAT))}))
        WHERE reason IS NOT NULL)"""

QUARANTINE_REJECTS_SQL = f"""
    WITH {_FAULTS}
    SELECT jid, adt, column_name, reason, raw_value, faults.faults FROM faults JOIN jobs USING (job)
    QUALIFY row_number() OVER (PARTITION BY job ORDER BY list_position({list(JOB_COLUMNS)}, column_name)) = 1"""


def cleaning_faults_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors per month and column, and the jobs that fixing only that column would recover."""
    return cleaning.count_errors_by_month(
        conform_schema(read_table(spark, data_dir, "job_dump"))
    )


CLEANING_FAULTS_BY_MONTH_SQL = f"""
    WITH {_FAULTS}
    SELECT ym, column_name, reason, count(*) AS faulty_rows, count(*) FILTER (faults.faults = 1) AS sole_fault_rows,
        month_rows
    FROM faults JOIN (SELECT ym, count(*) AS month_rows FROM jobs GROUP BY ym) USING (ym)
    GROUP BY ALL"""


def repeated_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job ids that are still duplicated after cleaning, distinguishing duplicate records from reruns."""
    return audits.find_duplicate_job_ids(read_cleaned_jobs(spark, data_dir))


REPEATED_JOB_IDS_SQL = f"""
    SELECT jid, count(*) AS row_count, count(DISTINCT (sdt, edt)) AS attempts, min(sdt) AS first_sdt,
        max(edt) AS last_edt, bool_or(ec = 0) AS any_completed
    FROM {sql.VALID_DUMP} WHERE jid <> '' GROUP BY jid HAVING row_count > 1"""


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs, distinct identifiers and distinct encoder texts in a publish run, per month and overall."""
    return profiling.count_distinct_values(
        with_arrival_month(read_cleaned_jobs(spark, data_dir))
    )


RUN_COUNTS_SQL = f"""
    SELECT coalesce(month, 'all') AS ym, count(*) AS jobs, count(DISTINCT jid) AS jids, count(DISTINCT usr) AS users,
        count(DISTINCT jnam) AS job_names, count(DISTINCT jobenv_req) AS environments,
        count(DISTINCT {sql.text()}) AS texts
    FROM (SELECT *, {sql.MONTH} AS month FROM {sql.VALID_DUMP}) GROUP BY ROLLUP (month)"""


def roofline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid job's FLOPS, memory bandwidth, intensity, performance class, exit state and duration."""
    return with_features(read_cleaned_jobs(spark, data_dir)).select(
        "jid", "adt", *FEATURES
    )


ROOFLINE_FEATURES_SQL = f"""
    SELECT jid, adt, flops, mbwidth, opint, pclass, exit_state, duration FROM {sql.derive_features_sql(sql.VALID_DUMP)}"""
