"""Apply incremental exports to a pseudonymized job table partitioned by arrival month."""

from pyspark.sql import DataFrame

from jobmill.operators.changes import (
    OUTCOME_KEYS,
    get_latest_records,
    filter_unapplied_changes,
    count_outcomes,
    update_outcome_counts,
)
from jobmill.operators.cleaning import HAS_JOB_ID, clean
from jobmill.operators.distributions import with_arrival_month
from jobmill.operators.features import with_features
from jobmill.operators.keyed_labels import pseudonymize, salt_check
from jobmill.operators.relational import anti_join_stored, aggregate, with_columns
from jobmill.session import run_concurrently
from jobmill.sources.dumps import conform_schema
from jobmill.storage.batch_table import BatchTable
from jobmill.storage.files import HadoopFileSystem
from jobmill.storage.journalled_table import JournalledTable
from jobmill.storage.monthly_table import MonthlyTable, by_month
from jobmill.storage.sinks import write_table
from jobmill.storage.workspace import Workspace, checkpoint


def to_storage_format(cleaned_df: DataFrame, salt: str) -> DataFrame:
    """Convert cleaned jobs to the job table schema, with features, salted labels and the arrival month `ym`."""
    return with_arrival_month(pseudonymize(with_features(cleaned_df), salt))


def to_storage_format_by_month(cleaned_df: DataFrame, salt: str) -> DataFrame:
    """Repartition cleaned jobs by month for writing and convert them to the job table schema.

    Labels and features double the row size, so they are added after the shuffle.
    """
    return to_storage_format(by_month(with_arrival_month(cleaned_df)), salt)


def get_initial_versions(dump_df: DataFrame) -> DataFrame:
    """Return the dump's valid jobs for the initial load. `rec_no` is null because they do not come from an export."""
    return with_columns(clean(conform_schema(dump_df)), rec_no="bigint(NULL)")


def initialize_job_table(
    table: MonthlyTable, dump_df: DataFrame, salt: str
) -> MonthlyTable:
    """Create a job table from a raw dump."""
    return table.create(
        to_storage_format_by_month(get_initial_versions(dump_df), salt),
        gathered=True,
        salt_check=salt_check(salt),
    )


def require_same_salt(table: JournalledTable, salt: str) -> None:
    """Raise if the salt differs from the table's, since no job id would match and every job would appear new."""
    if table.properties().get("salt_check") not in (None, salt_check(salt)):
        raise ValueError(f"{table.path} was labelled under another salt")


def prepare_export_updates(export_df: DataFrame, salt: str) -> DataFrame:
    """Return the latest valid version of each job in an export, in storage format. Invalid versions are ignored."""
    return to_storage_format(
        get_latest_records(clean(conform_schema(export_df, keep=["rec_no"]))), salt
    )


def merge_export(
    table: MonthlyTable, export_df: DataFrame, salt: str, unmatched_path: str
) -> None:
    """Upsert an export by job id, replacing all stored rows for each job unless a newer version is already stored.

    Valid records without a job id cannot be merged, so they are pseudonymized and written to `unmatched_path`. The
    merge is idempotent, and a rerun completes an interrupted merge.
    """
    HadoopFileSystem(table.spark).require_apart(table.path, unmatched_path)
    require_same_salt(table, salt)
    unmatched_df = clean(conform_schema(export_df, keep=["rec_no"])).filter(
        f"NOT {HAS_JOB_ID}"
    )
    with Workspace(table.spark) as workspace:
        changes_df, _ = run_concurrently(
            table.spark,
            lambda: workspace.stage(
                filter_unapplied_changes(
                    prepare_export_updates(export_df, salt), table.read()
                )
            ),
            lambda: write_table(to_storage_format(unmatched_df, salt), unmatched_path),
        )
        table.upsert(changes_df, "jid")


def append_new_jobs(table: MonthlyTable, export_df: DataFrame, salt: str) -> DataFrame:
    """Append the export's jobs whose id is not yet in the table, and return monthly row counts before and after.

    Existing files are not modified. New jobs are found by an anti join against the table, so reruns add no duplicates.
    """
    require_same_salt(table, salt)
    stored_df = table.read()
    with Workspace(table.spark) as workspace:
        new_jobs_df = workspace.stage(
            anti_join_stored(
                stored_df, prepare_export_updates(export_df, salt), ["jid"]
            ).select(*stored_df.columns)
        )
        combined_df = stored_df.selectExpr("ym", "adt", "false AS is_new").union(
            new_jobs_df.selectExpr("ym", "adt", "true")
        )
        monthly_counts_df = aggregate(
            combined_df,
            ["ym"],
            rows_before="count_if(NOT is_new)",
            rows_added="count_if(is_new)",
            rows_after="count(*)",
            first_adt="min(adt)",
            last_adt="max(adt)",
        )
        summary_df = checkpoint(monthly_counts_df)
        table.append(new_jobs_df)
    return summary_df


def initialize_outcome_counts(counts_table: BatchTable, stored_df: DataFrame) -> None:
    """Compute the initial outcome counts from the stored jobs and write them as batch 0."""
    counts_table.write(0, count_outcomes(stored_df, "jobs_after"))


def refresh_outcome_counts(
    counts_table: BatchTable,
    batch_id: int,
    stored_df: DataFrame,
    export_df: DataFrame,
    salt: str,
) -> DataFrame:
    """Incrementally compute the post-merge outcome counts from the changed jobs and write them as `batch_id`.

    Call this before `merge_export`, with consecutive batch ids starting at 1. An existing batch is not recomputed.
    """
    if counts_table.has(batch_id):
        return counts_table.read(batch_id)
    previous_counts_df = counts_table.read(batch_id - 1).selectExpr(
        *OUTCOME_KEYS, "jobs_after AS jobs_before"
    )
    with Workspace(counts_table.spark) as workspace:
        changes_df = workspace.stage(
            filter_unapplied_changes(prepare_export_updates(export_df, salt), stored_df)
        )
        return counts_table.write(
            batch_id, update_outcome_counts(previous_counts_df, stored_df, changes_df)
        )
