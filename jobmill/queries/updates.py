"""Incremental updates that apply the delta export to tables built from the dump."""

from pyspark.sql import DataFrame, SparkSession

from jobmill.functions.workload import POWER_SERIES
from jobmill.operators.changes import OUTCOME_KEYS
from jobmill.operators.splits import count_split_changes
from jobmill.plans import updates
from jobmill.queries import sql_fragments as sql
from jobmill.queries.tables import EXAMPLE_SALT, read_cleaned_jobs, read_table
from jobmill.storage.batch_table import BatchTable
from jobmill.storage.monthly_table import MonthlyTable
from jobmill.storage.workspace import Workspace


def _create_job_table(data_dir: str, workspace: Workspace) -> MonthlyTable:
    table = MonthlyTable(workspace.spark, workspace / "jobs")
    return updates.initialize_job_table(
        table, read_table(workspace.spark, data_dir, "job_dump"), EXAMPLE_SALT
    )


def upsert_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dump partitioned by month, upsert the export by job id, and return the merged table."""
    workspace = Workspace(spark)
    table = _create_job_table(data_dir, workspace)
    updates.merge_export(
        table,
        read_table(spark, data_dir, "job_delta"),
        EXAMPLE_SALT,
        workspace / "without_id",
    )
    return table.read().select(
        "jid",
        "usr",
        "adt",
        "edt",
        "ec",
        "econ",
        "duration",
        "pclass",
        "exit_state",
        "rec_no",
    )


UPSERT_RELEASE_SQL = f"""
    WITH winners AS MATERIALIZED {sql.LATEST_DELTA_RECORDS},
        merged AS (FROM {sql.VALID_DUMP} ANTI JOIN winners USING (jid) UNION ALL BY NAME FROM winners)
    SELECT jid, usr, adt, edt, ec, econ, duration, pclass, exit_state, rec_no
    FROM {sql.labelled(sql.derive_features_sql("merged"))}"""


def append_late_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dump partitioned by month, append the export's new jobs, and return row count changes per month."""
    table = _create_job_table(data_dir, Workspace(spark))
    return updates.append_new_jobs(
        table, read_table(spark, data_dir, "job_delta"), EXAMPLE_SALT
    )


APPEND_LATE_JOBS_SQL = f"""
    WITH stored AS MATERIALIZED {sql.VALID_DUMP}
    SELECT {sql.MONTH} AS ym, count(*) - count(rec_no) AS rows_before, count(rec_no) AS rows_added,
        count(*) AS rows_after, min(adt) AS first_adt, max(adt) AS last_adt
    FROM (FROM stored UNION ALL BY NAME FROM {sql.LATEST_DELTA_RECORDS} ANTI JOIN stored USING (jid))
    GROUP BY ym"""


def resplit_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs by old and new assignment when the 80/20 train/test split is recomputed with the export appended."""
    return count_split_changes(
        read_cleaned_jobs(spark, data_dir),
        read_cleaned_jobs(spark, data_dir, "job_delta"),
    )


RESPLIT_AFTER_APPEND_SQL = f"""
    WITH stored AS MATERIALIZED (SELECT adt, NULL AS rec_no FROM {sql.VALID_DUMP}),
        together AS MATERIALIZED (FROM stored UNION ALL SELECT adt, rec_no FROM {sql.VALID_DELTA})
    SELECT CASE WHEN rec_no IS NOT NULL THEN 'none' WHEN adt <= old_threshold THEN 'train' ELSE 'test' END AS old_split,
        if(adt <= new_threshold, 'train', 'test') AS new_split, count(*) AS jobs, old_threshold, new_threshold
    FROM (
        SELECT *, {sql.threshold("stored", 0.8)} AS old_threshold, {sql.threshold("together", 0.8)} AS new_threshold
        FROM together)
    GROUP BY ALL"""


def refresh_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dump's monthly outcome counts, then refresh them using only the jobs the export adds or updates."""
    workspace = Workspace(spark)
    jobs_df = updates.to_storage_format(
        updates.get_initial_versions(read_table(spark, data_dir, "job_dump")),
        EXAMPLE_SALT,
    )
    staged_df = workspace.stage(
        jobs_df.select("jid", "rec_no", *OUTCOME_KEYS, "nnuma", *POWER_SERIES)
    )
    counts = BatchTable(spark, workspace / "counts")
    updates.initialize_outcome_counts(counts, staged_df)
    return updates.refresh_outcome_counts(
        counts, 1, staged_df, read_table(spark, data_dir, "job_delta"), EXAMPLE_SALT
    )


REFRESH_REPORT_COUNTS_SQL = f"""
    WITH winners AS MATERIALIZED {sql.LATEST_DELTA_RECORDS},
        jobs AS (
            SELECT *, jid IN (SELECT jid FROM winners) AS replaced FROM {sql.VALID_DUMP} UNION ALL BY NAME FROM winners)
    SELECT {sql.MONTH} AS ym, exit_state, pclass, count(*) - count(rec_no) AS jobs_before,
        count(*) FILTER (replaced) AS jobs_removed, count(rec_no) AS jobs_added,
        count(*) FILTER (replaced IS NOT true) AS jobs_after
    FROM {sql.derive_features_sql("jobs")} WHERE {sql.HAS_PLAUSIBLE_POWER} GROUP BY ALL"""
