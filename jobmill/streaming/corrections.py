"""Streaming jobs for late, out-of-order or duplicate export records. `rec_no` identifies and orders the records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobmill.functions.times import DAY, epoch_seconds, is_placeholder, period_index
from jobmill.operators.changes import get_latest_records
from jobmill.operators.cleaning import HAS_JOB_ID, clean
from jobmill.operators.keyed_labels import salt_check
from jobmill.operators.label_maps import ORIGINAL_COLUMNS, unpivot_identifiers
from jobmill.operators.relational import (
    anti_join_stored,
    aggregate,
    with_columns,
    build_range_filter,
)
from jobmill.plans.label_store import LabelStore
from jobmill.plans.updates import to_storage_format, require_same_salt
from jobmill.schema import OVERALL
from jobmill.sources.dumps import conform_schema
from jobmill.storage.batch_table import BatchTable
from jobmill.storage.journalled_table import JournalledTable
from jobmill.storage.monthly_table import MonthlyTable
from jobmill.storage.workspace import Workspace
from jobmill.streaming.feeds import start

# The counts that `ExportLag` maintains, each with the predicate that selects its records.
_LAG_COUNT_CONDITIONS = {
    "records": "true",
    "untimed": "lag IS NULL",
    "late": f"lag > {DAY}",
}


class LatestJobs:
    """Maintains a `table` with the latest valid version of each job and its `versions` count.

    Corrections can arrive arbitrarily late, so streaming state would have to duplicate the whole table. Instead, the
    table itself serves as the state, along with a log of the record numbers already counted. Each micro-batch scans the
    log only within its own `rec_no` range, and a redelivered record causes no file rewrites.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = MonthlyTable(spark, f"{folder}/jobs")
        self.log = JournalledTable(spark, f"{folder}/record_numbers", "section")

    def start(
        self, records: DataFrame, salt: str, every: str | None = None
    ) -> StreamingQuery:
        require_same_salt(self.table, salt)
        jobs = to_storage_format(
            clean(conform_schema(records, keep=["rec_no"])).filter(HAS_JOB_ID), salt
        )
        return start(
            jobs.writeStream.foreachBatch(partial(self.take, check=salt_check(salt))),
            self.folder,
            every,
        )

    def take(self, jobs: DataFrame, batch_id: int, check: str) -> None:
        """Upsert a micro-batch. The log is written last, so a retried batch identifies the same records as new."""
        with Workspace(self.table.spark) as workspace:
            jobs = workspace.stage(jobs)
            new_keys = jobs.select("jid", "rec_no").distinct()
            self.log.recover()
            if self.log.exists():
                new_keys = anti_join_stored(
                    self.log.read().filter(build_range_filter(jobs, "rec_no")),
                    new_keys,
                    ["rec_no"],
                )
            new_keys = workspace.stage(new_keys)
            if not self.table.has_batch(batch_id):
                version_counts = aggregate(new_keys, ["jid"], versions="count(*)")
                changes = workspace.stage(
                    get_latest_records(jobs).join(version_counts, "jid")
                )
                self.table.upsert(
                    changes,
                    "jid",
                    _merge_job_versions,
                    last_batch=batch_id,
                    salt_check=check,
                )
            log_entries = new_keys.selectExpr(
                "rec_no", f"'{OVERALL}' AS section"
            ).sortWithinPartitions("section", "rec_no")
            self.log.append_batch(log_entries, batch_id, gathered=True)


def _merge_job_versions(stored_and_arrived: DataFrame) -> DataFrame:
    return get_latest_records(
        with_columns(
            stored_and_arrived, versions="sum(versions) OVER (PARTITION BY jid)"
        )
    )


class LabelledRecords:
    """Pseudonymises incoming `records` with numbered labels, extending the label store as new identifiers appear."""

    def __init__(self, label_store: LabelStore, folder: str):
        self.folder = folder
        self.maps = label_store
        self.records = BatchTable(label_store.spark, f"{folder}/records")

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        return start(
            conform_schema(records, keep=["rec_no"]).writeStream.foreachBatch(
                self.take
            ),
            self.folder,
            every,
        )

    def take(self, records: DataFrame, batch_id: int) -> None:
        """Pseudonymise a micro-batch. The label maps are written first, so a retried batch reuses the same labels."""
        with Workspace(self.maps.spark) as workspace:
            self.records.write(
                batch_id,
                self.maps.extend(records, workspace).labelled.drop(*ORIGINAL_COLUMNS),
            )

    def new_entries(self) -> DataFrame:
        """Return the label map entries added by the records, each with the lowest `rec_no` seen for its value."""
        occurrences = unpivot_identifiers(
            self.records.read(), keep=["rec_no"], value="label"
        )
        added_entries = (
            self.maps.read()
            .filter("first_rec_no IS NOT NULL")
            .select("label", "clear_value")
        )
        first_occurrences = aggregate(
            occurrences, ["feature", "label"], first_rec_no="min(rec_no)"
        )
        return first_occurrences.join(added_entries, "label").select(
            "feature", "first_rec_no", "clear_value", "label"
        )


class ExportLag:
    """Tracks distinct record counts and the lag from job end to export, per UTC export day.

    Duplicates can arrive arbitrarily late, so the state has no watermark. Each record number is one bit in a bitmap of
    64-bit words. Setting a bit is idempotent, and partial aggregation merges any number of duplicates before the shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = "export_day date, word bigint, records bigint, untimed bigint, late bigint, max_lag bigint"
        self._words = BatchTable(spark, f"{folder}/words", schema)

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        export_seconds = "unix_seconds(exported_at)"
        lags = records.selectExpr(
            "shiftright(rec_no, 6) AS word",
            "shiftleft(1L, int(rec_no & 63)) AS bit",
            f"date_from_unix_date(int({period_index(export_seconds, DAY)})) AS export_day",
            f"if({is_placeholder('edt')}, NULL, {export_seconds} - {epoch_seconds('edt')}) AS lag",
        )
        bitmap_exprs = {
            name: f"bit_or(if({condition}, bit, 0))"
            for name, condition in _LAG_COUNT_CONDITIONS.items()
        }
        bitmaps = aggregate(
            lags, ["export_day", "word"], **bitmap_exprs, max_lag="max(lag)"
        )
        return start(
            bitmaps.writeStream.outputMode("update").foreachBatch(self.take),
            self.folder,
            every,
        )

    def take(self, updated_bitmaps: DataFrame, batch_id: int) -> None:
        if self._words.has(batch_id):
            # Spark commits its state only when the batch is consumed, so consume it even if it was already written.
            updated_bitmaps.write.format("noop").mode("append").save()
        self._words.write(batch_id, updated_bitmaps)

    def read(self) -> DataFrame:
        counts = {name: f"bit_count(bit_or({name}))" for name in _LAG_COUNT_CONDITIONS}
        bit_counts = aggregate(
            self._words.read(), ["export_day", "word"], **counts, max_lag="max(max_lag)"
        )
        return aggregate(
            bit_counts,
            ["export_day"],
            **{name: f"sum({name})" for name in counts},
            max_lag="max(max_lag)",
        )
