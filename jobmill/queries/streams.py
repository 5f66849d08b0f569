"""Streaming queries. Each replays a full table in micro-batches and reads the result once all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from jobmill.models.encoders import stand_in_encoder
from jobmill.models.examples import ENCODINGS, IS_TEST, IS_TRAIN, build_examples
from jobmill.models.neighbours import NeighbourIndex
from jobmill.operators.features import FEATURES
from jobmill.plans.label_store import LabelStore
from jobmill.plans.vector_store import VectorStore
from jobmill.queries import sql_fragments as sql
from jobmill.queries.tables import (
    EXAMPLE_SALT,
    read_archive,
    unpack_csv_exports,
    read_table,
    table_path,
)
from jobmill.schema import IDENTIFIERS
from jobmill.storage.workspace import Workspace
from jobmill.streaming.corrections import ExportLag, LabelledRecords, LatestJobs
from jobmill.streaming.intake import (
    CsvIntake,
    PublishedJobs,
    RunningCounts,
    encode_arriving_texts,
)
from jobmill.streaming.replay import Replay
from jobmill.streaming.scoring import StreamingScorer


def stream_publish_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, enrich and pseudonymize the streamed dump into a dataset partitioned by month, restarting mid-stream."""
    workspace = Workspace(spark)
    replay = Replay.of_table(table_path(data_dir, "job_dump"), workspace)
    dataset = PublishedJobs(spark, workspace / "published")
    replay.run(lambda raw_df: dataset.start(raw_df, EXAMPLE_SALT), stop_after=1)
    return dataset.read().select(*IDENTIFIERS, "adt", "ym", *FEATURES)


STREAM_PUBLISH_JOBS_SQL = f"""
    SELECT jid, usr, jnam, jobenv_req, adt, {sql.MONTH} AS ym, flops, mbwidth, opint, pclass, exit_state, duration
    FROM {sql.labelled(sql.derive_features_sql(sql.VALID_DUMP))}"""


def stream_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports as they arrive, restarting mid-stream, and return per-file ingestion statistics."""
    workspace = Workspace(spark)
    ingestion = CsvIntake(spark, workspace / "intake")
    Replay.of_csv_files(spark, unpack_csv_exports(data_dir, workspace)).run(
        ingestion.start, stop_after=1
    )
    return ingestion.ledger()


STREAM_CSV_INTAKE_SQL = f"""
    WITH records AS MATERIALIZED {sql.DUMP_RECORDS}
    SELECT file_name, count(*) AS records, count(usable.adt) AS kept, count(*) - kept AS rejected,
        min(usable.adt) AS first_adt, max(usable.adt) AS last_adt
    FROM records LEFT JOIN {sql.kept("records")} AS usable USING (file_name, line_no)
    GROUP BY file_name"""


def stream_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dump's ten workload distributions, updating them incrementally with each micro-batch."""
    workspace = Workspace(spark)
    replay = Replay.of_table(table_path(data_dir, "job_dump"), workspace)
    counts = RunningCounts(spark, workspace / "report")
    replay.run(counts.start)
    return counts.read()


STREAM_REPORT_COUNTS_SQL = sql.workload_counts_sql(
    sql.derive_features_sql(sql.VALID_DUMP)
)


def stream_latest_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each job in the streamed export, tolerating out-of-order records."""
    workspace = Workspace(spark)
    replay = Replay.of_table(table_path(data_dir, "job_delta"), workspace)
    latest_jobs = LatestJobs(spark, workspace / "latest")
    replay.run(lambda records_df: latest_jobs.start(records_df, EXAMPLE_SALT))
    return latest_jobs.table.read().select(
        "jid", "usr", "rec_no", "adt", "edt", "ec", "econ", "versions"
    )


STREAM_LATEST_JOBS_SQL = f"""
    SELECT jid, usr, rec_no, adt, edt, ec, econ, count(DISTINCT rec_no) OVER (PARTITION BY jid) AS versions
    FROM {sql.labelled(f"(FROM {sql.VALID_DELTA} WHERE jid <> '')")}
    QUALIFY row_number() OVER (PARTITION BY jid ORDER BY rec_no DESC) = 1"""


def stream_sequential_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential labels to the streamed export and return the entries added to the stored label maps."""
    workspace = Workspace(spark)
    replay = Replay.of_table(table_path(data_dir, "job_delta"), workspace)
    label_store = LabelStore(spark, workspace / "maps").create(
        read_table(spark, data_dir, "label_map")
    )
    labelled_records = LabelledRecords(label_store, workspace / "labelled")
    replay.run(labelled_records.start)
    return labelled_records.new_entries()


def stream_encode_new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dump and return the embeddings added to the vector store. Only unseen texts are encoded."""
    workspace = Workspace(spark)
    replay = Replay.of_table(table_path(data_dir, "job_dump"), workspace)
    existing_df = read_table(spark, data_dir, "text_vectors")
    store = VectorStore(spark, workspace / "vectors").create(existing_df)
    replay.run(lambda raw_df: encode_arriving_texts(raw_df, store, stand_in_encoder))
    return store.read().join(existing_df, "embed_text", "left_anti")


STREAM_ENCODE_NEW_TEXTS_SQL = f"""
    SELECT embed_text, {sql.stub_embedding_sql("embed_text")} AS embedding
    FROM (SELECT {sql.text()} AS embed_text FROM {sql.VALID_DUMP} EXCEPT SELECT embed_text FROM text_vectors)"""


def stream_export_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct record count and the lag between job end and export, per export day."""
    workspace = Workspace(spark)
    replay = Replay.of_table(table_path(data_dir, "job_delta"), workspace)
    lag = ExportLag(spark, workspace / "lag")
    replay.run(lag.start)
    return lag.read()


STREAM_EXPORT_LAG_SQL = f"""
    SELECT make_timestamp(micros)::DATE AS export_day, count(*) AS records, count(*) - count(lag) AS untimed,
        count(*) FILTER (lag > 86400) AS late, max(lag) AS max_lag
    FROM (
        SELECT DISTINCT rec_no, epoch_us(exported_at) AS micros,
            if(edt LIKE '1970%', NULL, floor((micros - epoch_us({sql.timestamp("edt")})) / 1e6)::BIGINT) AS lag
        FROM job_delta)
    GROUP BY ALL"""


def stream_score_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a k-NN model on label numbers once and return its monthly metrics on the streamed test set."""
    workspace = Workspace(spark)
    replay = Replay.of_table(
        table_path(data_dir, "job_archive"),
        workspace,
        without=["embedding", "embedding_anon"],
    )
    index = NeighbourIndex(
        build_examples(read_archive(spark, data_dir)).filter(IS_TRAIN),
        ENCODINGS["int_anon"],
    )
    scorer = StreamingScorer(spark, index, workspace / "scores")
    replay.run(
        lambda stream_df: scorer.start(build_examples(stream_df).filter(IS_TEST))
    )
    return scorer.read()


STREAM_SCORE_JOBS_SQL = f"""
    SELECT file_month, {sql.VOTE_SCORES} FROM {sql.neighbour_votes_sql(sql.LABEL_NUMBER_VECTOR)} GROUP BY file_month"""
