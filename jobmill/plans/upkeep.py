"""Table maintenance: small-file compaction, user data deletion and release reconciliation."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmill.operators.label_maps import unpivot_identifiers
from jobmill.operators.parity import ParityTotals, compare_releases
from jobmill.operators.relational import aggregate, semi_join_stored
from jobmill.plans.label_store import LabelStore
from jobmill.plans.vector_store import VectorStore
from jobmill.session import create_small_df
from jobmill.storage.files import HadoopFileSystem
from jobmill.storage.journalled_table import DEFAULT_FILE_BYTES, JournalledTable
from jobmill.storage.sinks import write_table
from jobmill.storage.workspace import Workspace, checkpoint

log = logging.getLogger(__name__)


def compact_table(
    table: JournalledTable, file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact a table's small files and return `files_before` and `files_after` for each partition (`section`).

    Rows and the table's record of ingested batches are preserved, so a stopped stream can resume.
    """

    def count_files(count_column: str) -> DataFrame:
        return checkpoint(
            aggregate(table.data_files(), ["section"], **{count_column: "count(*)"})
        )

    table.recover()
    before_df = count_files("files_before")
    table.compact(file_bytes)
    return before_df.join(count_files("files_after"), "section")


def withdraw_users(
    jobs_table: JournalledTable,
    label_store: LabelStore,
    vector_store: VectorStore,
    users: Sequence[str],
) -> DataFrame:
    """Delete the jobs and embeddings of `users` (plaintext names), and the label map entries used only by those jobs.

    Returns `rows_before`, `rows_removed` and `rows_after` per `store` and `section`. Unknown users are ignored. The
    data a rerun needs to identify the affected rows is deleted last: first the jobs, then the users' own map entries.

    Like all replaced files, those that contained a deleted row are moved to the store's backup directory (`shelf`).
    Give the stores a private backup directory, and permanently delete it to complete the removal.
    """
    stores = {
        "jobs": jobs_table,
        "labels": label_store.table,
        "vectors": vector_store.table,
    }
    for table in stores.values():
        HadoopFileSystem(jobs_table.spark).require_apart(
            table.shelf, *(other.path for other in stores.values())
        )
        table.recover()

    def count_rows(count_column: str) -> DataFrame:
        store_dfs = (
            table.read().select(F.lit(store_name), table.section)
            for store_name, table in stores.items()
        )
        combined_df = reduce(DataFrame.union, store_dfs).toDF("store", "section")
        return checkpoint(
            aggregate(combined_df, ["store", "section"], **{count_column: "count(*)"})
        )

    before_df = count_rows("rows_before")
    # Pass the user names as a DataFrame to keep them out of query plans and event logs.
    user_names_df = F.broadcast(
        create_small_df(
            jobs_table.spark, [(user,) for user in users], "clear_value string"
        )
    )
    with Workspace(jobs_table.spark) as workspace:
        user_entries_df = (
            label_store.read()
            .filter("feature = 'usr'")
            .join(user_names_df, "clear_value", "left_semi")
        )
        user_entries_df = workspace.stage(user_entries_df.select("feature", "label"))
        user_labels_df = user_entries_df.selectExpr("label AS usr")
        label_store.table.remove(
            workspace.stage(_find_exclusive_labels(user_labels_df, jobs_table.read()))
        )
        vector_store.table.remove(
            workspace.stage(_find_user_texts(user_names_df, vector_store.read()))
        )
        jobs_table.remove(user_labels_df)
        label_store.table.remove(user_entries_df)

    log.warning(
        "Destroy %s to finish the withdrawal",
        ", ".join(table.shelf for table in stores.values()),
    )
    counts_df = before_df.join(
        count_rows("rows_after"), ["store", "section"], "left"
    ).fillna(0)
    return counts_df.selectExpr(
        *before_df.columns, "rows_before - rows_after AS rows_removed", "rows_after"
    )


@dataclass(frozen=True)
class ReconciliationResult:
    """The stored `differences` between two releases, and their `totals`."""

    differences: DataFrame
    totals: ParityTotals


def reconcile(
    monthly_df: DataFrame, single_run_df: DataFrame, folder: str
) -> ReconciliationResult:
    """Compare a monthly release with a single-run dataset that uses the same salted labels. Neither is modified.

    Writes the `differences` table and `totals.json` under `folder`.
    """
    spark = monthly_df.sparkSession
    with Workspace(spark) as workspace:
        differences_df, totals = compare_releases(monthly_df, single_run_df, workspace)
        stored_differences_df = write_table(differences_df, f"{folder}/differences")
    HadoopFileSystem(spark).write_text(
        f"{folder}/totals.json", json.dumps(asdict(totals), indent=2) + "\n"
    )
    return ReconciliationResult(stored_differences_df, totals)


def _find_exclusive_labels(user_labels_df: DataFrame, jobs_df: DataFrame) -> DataFrame:
    """Return the job id, job name and environment labels that occur only in the given users' jobs."""
    candidate_labels_df, retained_labels_df = (
        unpivot_identifiers(
            jobs_df.join(F.broadcast(user_labels_df), "usr", join_type), value="label"
        ).filter("feature <> 'usr'")
        for join_type in ("left_semi", "left_anti")
    )
    return candidate_labels_df.subtract(
        semi_join_stored(
            candidate_labels_df, retained_labels_df, ["feature", "label"]
        ).distinct()
    )


def _find_user_texts(user_names_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Return stored texts that equal a user name or start with one followed by a comma. Names may contain commas."""
    first_field_matches = (
        "substring_index(embed_text, ',', 1) = substring_index(clear_value, ',', 1)"
    )
    full_name_matches = "startswith(embed_text || ',', clear_value || ',')"
    return vectors_df.select("embed_text").join(
        user_names_df,
        F.expr(f"{first_field_matches} AND {full_name_matches}"),
        "left_semi",
    )
