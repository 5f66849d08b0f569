"""Table maintenance queries: compaction, user data deletion and release reconciliation."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobmill.models.encoders import stand_in_encoder
from jobmill.operators.keyed_labels import convert_numbered_labels
from jobmill.operators.relational import aggregate
from jobmill.plans import upkeep
from jobmill.plans.label_store import LabelStore
from jobmill.plans.monthly_release import MonthlyRelease
from jobmill.plans.publish import publish_dataset
from jobmill.plans.vector_store import VectorStore
from jobmill.queries import sql_fragments as sql
from jobmill.queries.publishing import GENERATE_DATASET_CSV_SQL
from jobmill.queries.tables import (
    EXAMPLE_SALT,
    read_archive,
    unpack_csv_exports,
    read_table,
    table_path,
)
from jobmill.schema import RELEASE_COLUMNS
from jobmill.session import run_concurrently
from jobmill.storage.journalled_table import JournalledTable
from jobmill.storage.workspace import Workspace
from jobmill.streaming.corrections import LabelledRecords
from jobmill.streaming.intake import PublishedJobs, encode_arriving_texts
from jobmill.streaming.replay import Replay


def compact_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into the job, label and vector stores, compact each midway and at the end, and count rows and files."""

    def ingest_and_compact(
        store_name: str,
        source: str,
        count_col: str,
        table: JournalledTable,
        start_query: Callable[[DataFrame], StreamingQuery],
    ) -> DataFrame:
        with Workspace(spark) as replay_workspace:
            replay = Replay.of_table(
                table_path(data_dir, source), replay_workspace, batches=4
            )
            replay.run(start_query, stop_after=2, meanwhile=table.compact)
        file_counts_df = upkeep.compact_table(table)
        rows_df = table.read().selectExpr(
            f"'{store_name}' AS store", f"{table.section} AS section", count_col
        )
        aggregations = {
            "row_count": "count(*)",
            "distinct_values": f"count(DISTINCT {count_col})",
        }
        summary_df = aggregate(rows_df, ["store", "section"], **aggregations)
        return summary_df.join(file_counts_df, "section").select(
            *summary_df.columns, "files_before", "files_after"
        )

    workspace = Workspace(spark)
    job_store = PublishedJobs(spark, workspace / "published")
    label_store = LabelStore(spark, workspace / "maps").create(
        read_table(spark, data_dir, "label_map")
    )
    vector_store = VectorStore(spark, workspace / "vectors").create(
        read_table(spark, data_dir, "text_vectors")
    )
    start_encoding = partial(
        encode_arriving_texts, store=vector_store, encoder=stand_in_encoder
    )
    summaries = run_concurrently(
        spark,
        partial(
            ingest_and_compact,
            "jobs",
            "job_dump",
            "jid",
            job_store.table,
            partial(job_store.start, salt=EXAMPLE_SALT),
        ),
        partial(
            ingest_and_compact,
            "labels",
            "job_delta",
            "clear_value",
            label_store.table,
            LabelledRecords(label_store, workspace / "out").start,
        ),
        partial(
            ingest_and_compact,
            "vectors",
            "job_dump",
            "embed_text",
            vector_store.table,
            start_encoding,
        ),
    )
    return reduce(DataFrame.union, summaries)


def withdraw_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete three users from copies of the archive, label maps and vector store, and count rows removed from each."""
    workspace = Workspace(spark)
    stores = run_concurrently(
        spark,
        lambda: JournalledTable(spark, workspace / "jobs", "file_name").create(
            read_archive(spark, data_dir)
        ),
        lambda: LabelStore(spark, workspace / "maps").create(
            read_table(spark, data_dir, "label_map")
        ),
        lambda: VectorStore(spark, workspace / "vectors").create(
            read_table(spark, data_dir, "text_vectors")
        ),
    )
    return upkeep.withdraw_users(*stores, users=["sweepbot", "tutorlab", "nobody"])


WITHDRAW_USERS_SQL = f"""
    WITH names(name) AS (VALUES ('sweepbot'), ('tutorlab'), ('nobody')),
        users AS (SELECT label FROM label_map WHERE feature = 'usr' AND clear_value IN (FROM names)),
        jobs AS (SELECT file_name, jid, usr, jnam, jobenv_req, usr IN (FROM users) AS goes FROM job_archive),
        unused AS (SELECT clear_value FROM {sql.unpivot_identifiers_sql("jobs")} GROUP BY clear_value HAVING bool_and(goes))
    SELECT store, section, count(*) AS rows_before, count(*) FILTER (goes) AS rows_removed,
        count(*) FILTER (NOT goes) AS rows_after
    FROM (
        SELECT 'jobs' AS store, file_name AS section, goes FROM jobs
        UNION ALL SELECT 'labels', feature, label IN (FROM users UNION FROM unused) FROM label_map
        UNION ALL SELECT 'vectors', 'all', EXISTS (FROM names WHERE starts_with(embed_text || ',', name || ','))
            FROM text_vectors)
    GROUP BY store, section"""


def reconcile_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs that differ between the monthly release and the single-run dataset of the same CSV exports."""
    workspace = Workspace(spark)
    exports_dir = unpack_csv_exports(data_dir, workspace)
    release = MonthlyRelease(spark, workspace / "release", workspace / "private")
    options = {"source_format": "csv", "train_ratio": 0.8, "salt": EXAMPLE_SALT}
    _, publication = run_concurrently(
        spark,
        lambda: release.run(exports_dir, stand_in_encoder),
        lambda: publish_dataset(
            spark, exports_dir, workspace / "dataset", stand_in_encoder, **options
        ),
    )
    monthly_df = convert_numbered_labels(
        release.months.read(), release.maps.read(), EXAMPLE_SALT
    ).drop("unresolved")
    return upkeep.reconcile(
        monthly_df, publication.dataset, workspace / "parity"
    ).differences


_CHANGED_COLUMNS = ", ".join(
    f"""if(list_sort(list(DISTINCT {name}) FILTER (monthly > 0))
        IS DISTINCT FROM list_sort(list(DISTINCT {name}) FILTER (single > 0)), '{name}', NULL)"""
    for name in RELEASE_COLUMNS
)

RECONCILE_RELEASES_SQL = f"""
    WITH versions AS (
        SELECT {sql.RELEASE_COLUMNS_SQL}, count(is_monthly) AS monthly, count(*) - monthly AS single
        FROM (
            SELECT *, true AS is_monthly FROM ({sql.published_dataset_sql(sql.kept(sql.EXPORT_RECORDS), 0.8)})
            UNION ALL BY NAME FROM ({GENERATE_DATASET_CSV_SQL}))
        GROUP BY {sql.RELEASE_COLUMNS_SQL})
    SELECT jid, adt, sum(monthly)::BIGINT AS monthly_rows, sum(single)::BIGINT AS single_rows,
        sum(least(monthly, single))::BIGINT AS matched_rows,
        if(least(monthly_rows, single_rows) = 0, '', concat_ws(',', {_CHANGED_COLUMNS})) AS changed_columns
    FROM versions GROUP BY jid, adt HAVING matched_rows < greatest(monthly_rows, single_rows)"""
