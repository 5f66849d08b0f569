"""Streaming ingestion of raw jobs: cleaning, publishing, counting and encoding."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobmill.functions.workload import POWER_SERIES
from jobmill.operators.cleaning import clean, is_usable, get_rejected_rows
from jobmill.operators.distributions import (
    COUNT_KEYS,
    with_arrival_month,
    compute_workload_counts,
)
from jobmill.operators.encoding import DEFAULT_BATCH_SIZE, Encoder
from jobmill.operators.features import with_features
from jobmill.operators.keyed_labels import salt_check
from jobmill.operators.relational import aggregate, with_columns
from jobmill.plans.updates import to_storage_format_by_month, require_same_salt
from jobmill.plans.vector_store import VectorStore
from jobmill.schema import EMBED_TEXT_COLUMNS
from jobmill.session import run_concurrently
from jobmill.sources.dumps import conform_schema, read_csv_records
from jobmill.storage.batch_table import BatchTable
from jobmill.storage.monthly_table import MonthlyTable
from jobmill.storage.workspace import Workspace
from jobmill.streaming.feeds import start


class PublishedJobs:
    """Cleans raw jobs, adds features and salted labels, and appends them to a dataset partitioned by arrival month.

    The `table` records each batch ID in the same commit as its rows, so it can be compacted whenever the stream is idle.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = MonthlyTable(spark, f"{folder}/jobs")

    def start(
        self, raw: DataFrame, salt: str, every: str | None = None
    ) -> StreamingQuery:
        require_same_salt(self.table, salt)

        def process_batch(cleaned_jobs: DataFrame, batch_id: int) -> None:
            jobs = to_storage_format_by_month(cleaned_jobs, salt)
            self.table.append_batch(
                jobs, batch_id, gathered=True, salt_check=salt_check(salt)
            )

        return start(
            clean(conform_schema(raw)).writeStream.foreachBatch(process_batch),
            self.folder,
            every,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class CsvIntake:
    """Ingests CSV exports into `kept` and `rejected` tables, with an audit row per file in the `ledger`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.kept = BatchTable(spark, f"{folder}/kept")
        self.rejected = BatchTable(spark, f"{folder}/rejected")
        self._ledger = BatchTable(
            spark,
            f"{folder}/ledger",
            "file_name string, records bigint, kept bigint, rejected bigint, first_adt string, last_adt string",
        )

    def start(self, paths: DataFrame, every: str | None = None) -> StreamingQuery:
        """Ingest a stream from `arriving_csv_paths`. Streaming paths lets each file be parsed with its own header."""
        return start(paths.writeStream.foreachBatch(self.take), self.folder, every)

    def take(self, paths: DataFrame, batch_id: int) -> None:
        files = [unquote(row.path) for row in paths.collect()]
        if not files:
            return
        with Workspace(self.spark) as workspace:
            records = workspace.stage(read_csv_records(self.spark, files))
            file_stats = aggregate(
                with_columns(records, kept_adt=f"if({is_usable(records)}, adt, NULL)"),
                ["file_name"],
                records="count(*)",
                kept="count(kept_adt)",
                rejected="count(*) - count(kept_adt)",
                first_adt="min(kept_adt)",
                last_adt="max(kept_adt)",
            )
            run_concurrently(
                self.spark,
                lambda: self.kept.write(batch_id, clean(records)),
                lambda: self.rejected.write(batch_id, get_rejected_rows(records)),
                lambda: self._ledger.write(batch_id, file_stats),
            )

    def ledger(self) -> DataFrame:
        return self._ledger.read()


class RunningCounts:
    """Maintains cumulative workload counts of raw jobs. Each micro-batch adds its counts to the previous snapshot."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._versions = BatchTable(
            spark,
            f"{folder}/counts",
            "report string, ym string, bucket string, jobs bigint",
        )

    def start(self, raw: DataFrame, every: str | None = None) -> StreamingQuery:
        jobs = with_arrival_month(with_features(clean(conform_schema(raw))))
        projected_jobs = jobs.select(
            "ym", "ec", "duration", "exit_state", "pclass", "nnuma", *POWER_SERIES
        )
        return start(
            projected_jobs.writeStream.foreachBatch(self.take), self.folder, every
        )

    def take(self, jobs: DataFrame, batch_id: int) -> None:
        combined_counts = compute_workload_counts(jobs).unionByName(
            self._versions.read_latest()
        )
        self._versions.write(
            batch_id, aggregate(combined_counts, COUNT_KEYS, jobs="sum(jobs)")
        )

    def read(self) -> DataFrame:
        return self._versions.read_latest()


def encode_arriving_texts(
    raw: DataFrame,
    store: VectorStore,
    encoder: Encoder,
    batch_size: int = DEFAULT_BATCH_SIZE,
    every: str | None = None,
) -> StreamingQuery:
    """Embed new texts from raw jobs into a vector store. The store itself tracks which texts are already encoded."""
    writer = clean(conform_schema(raw)).select(*EMBED_TEXT_COLUMNS).writeStream
    return start(
        writer.foreachBatch(
            lambda jobs, _: store.add_missing(jobs, encoder, batch_size)
        ),
        store.path,
        every,
    )
