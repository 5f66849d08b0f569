"""Tests that streaming jobs restart without data loss or duplication, even when a completed batch is replayed."""

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from jobmill.plans.label_store import LabelStore
from jobmill.queries.labels import EXTEND_LABEL_MAPS_SQL
from jobmill.queries.streams import stream_sequential_labels
from jobmill.streaming.corrections import ExportLag, LabelledRecords, LatestJobs
from jobmill.streaming.feeds import arriving_csv_paths, arriving_parquet, start
from jobmill.streaming.intake import CsvIntake, PublishedJobs, RunningCounts
from jobmill.streaming.replay import Replay
from tests.comparison import assert_same_rows, collect_rows, run_sql, collect_values
from tests.samples import (
    HEADER,
    SALT,
    read_all_parquet_text,
    make_csv_line,
    data_files,
    make_export_records,
    make_raw_jobs,
    write_lines,
    write_parquet,
)

APRIL = "2021-04-01 00:00:00"


def delete_checkpoint_commits(output: str) -> None:
    """Clear the checkpoint commit log to simulate a crash after a batch is written but before it is committed."""
    for path in list((Path(output) / "_checkpoint" / "commits").iterdir()):
        path.unlink()


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a function that streams two files to a job, simulating a crash before commit between them.

    The second file's modification time is years earlier than the first's.
    """

    def run_with_restart(
        start_job, first_batch: pa.Table, second_batch: pa.Table
    ) -> None:
        schema = spark.read.parquet(
            write_parquet(tmp_path / "inbox" / "first.parquet", first_batch)
        ).schema
        start_job(
            arriving_parquet(spark, str(tmp_path / "inbox"), schema)
        ).awaitTermination()
        delete_checkpoint_commits(output)
        os.utime(
            write_parquet(tmp_path / "inbox" / "second.parquet", second_batch),
            (10**9, 10**9),
        )
        start_job(
            arriving_parquet(spark, str(tmp_path / "inbox"), schema)
        ).awaitTermination()

    return run_with_restart


def test_published_jobs_keep_duplicates_and_late_rows(spark, deliver, output):
    on_time_job = {"usr": "annabel", "adt": APRIL}
    late_job = {"usr": "annabel"}
    first_batch = make_raw_jobs(on_time_job, on_time_job)
    second_batch = make_raw_jobs(late_job, {"edt": ""})
    deliver(
        lambda raw_df: PublishedJobs(spark, output).start(raw_df, SALT),
        first_batch,
        second_batch,
    )
    assert collect_values(PublishedJobs(spark, output).read(), "ym") == [
        "21_03",
        "21_04",
        "21_04",
    ]
    assert "annabel" not in read_all_parquet_text(output)


def test_running_counts_accumulate_across_batches(spark, deliver, output):
    deliver(
        lambda raw_df: RunningCounts(spark, output).start(raw_df),
        make_raw_jobs({}, {"adt": APRIL}),
        make_raw_jobs({}),
    )
    counts_df = RunningCounts(spark, output).read().filter("report = 'jobs'")
    assert collect_rows(counts_df, "ym", "jobs") == [("21_03", 2), ("21_04", 1)]


def test_each_export_is_ingested_exactly_once(spark, tmp_path, output):
    def run_intake() -> CsvIntake:
        intake = CsvIntake(spark, output)
        intake.start(
            arriving_csv_paths(spark, str(tmp_path / "in box"), files_per_batch=1)
        ).awaitTermination()
        return intake

    write_lines(
        tmp_path / "in box" / "a.csv", [HEADER, make_csv_line() + ",extra", "short"]
    )
    write_lines(tmp_path / "in box" / "a.txt", [HEADER, make_csv_line()])
    run_intake()
    delete_checkpoint_commits(output)
    write_lines(tmp_path / "in box" / "A.csv", [HEADER, make_csv_line(adt=APRIL)])
    write_lines(tmp_path / "in box" / "b.CSV", [HEADER, make_csv_line(ec="x")])
    write_lines(tmp_path / "in box" / "empty.csv", [])
    intake = run_intake()
    assert collect_rows(intake.ledger()) == [
        ("A.csv", 1, 1, 0, APRIL, APRIL),
        ("a.csv", 2, 1, 1, "2021-03-01 10:00:00", "2021-03-01 10:00:00"),
        ("b.CSV", 1, 0, 1, None, None),
    ]
    assert collect_values(intake.kept.read(), "file_name") == ["A.csv", "a.csv"]
    assert collect_rows(intake.rejected.read(), "file_name", "reason") == [
        ("a.csv", "missing"),
        ("b.CSV", "not_a_number"),
    ]


def test_latest_version_is_kept_regardless_of_arrival_order(spark, deliver, output):
    latest = {"rec_no": 5, "jid": "a"}
    first_batch = make_export_records(latest, {"rec_no": 2, "jid": "b"})
    invalid = {"rec_no": 9, "jid": "a", "ec": None}
    missing_id = {"rec_no": 8, "jid": ""}
    stale = {"rec_no": 1, "jid": "a"}
    month_update = {"rec_no": 6, "jid": "b", "adt": APRIL}
    second_batch = make_export_records(latest, stale, month_update, invalid, missing_id)
    deliver(
        lambda records_df: LatestJobs(spark, output).start(records_df, SALT),
        first_batch,
        second_batch,
    )
    latest_df = LatestJobs(spark, output).table.read()
    assert collect_rows(latest_df, "rec_no", "ym", "versions") == [
        (5, "21_03", 2),
        (6, "21_04", 2),
    ]


def test_assigned_labels_are_stable_across_batches(spark, deliver, tmp_path, output):
    def make_job() -> LabelledRecords:
        return LabelledRecords(LabelStore(spark, str(tmp_path / "maps")), output)

    first_batch = make_export_records(
        {"rec_no": 7, "usr": "zoe"}, {"rec_no": 8, "usr": None}
    )
    second_batch = make_export_records(
        {"rec_no": 1, "usr": "abe"}, {"rec_no": 2, "usr": "zoe"}
    )
    deliver(lambda records_df: make_job().start(records_df), first_batch, second_batch)
    entries_df = make_job().new_entries().filter("feature = 'usr'").drop("feature")
    assert collect_rows(entries_df) == [
        (1, "abe", "usr_2"),
        (2, "zoe", "usr_0"),
        (8, None, "usr_1"),
    ]
    assert collect_rows(make_job().records.read(), "rec_no", "usr") == [
        (1, "usr_2"),
        (2, "usr_0"),
        (7, "usr_0"),
        (8, "usr_1"),
    ]
    assert "zoe" not in read_all_parquet_text(output)


def test_streaming_and_batch_label_the_same_values(spark, data_dir):
    stream_result = stream_sequential_labels(spark, data_dir).toArrow()
    batch_result = run_sql(EXTEND_LABEL_MAPS_SQL, data_dir)
    for columns in (["feature", "clear_value", "first_rec_no"], ["feature", "label"]):
        assert_same_rows(stream_result.select(columns), batch_result.select(columns))


def test_export_lag_deduplicates_redelivered_records(spark, deliver, output):
    def make_record(rec_no: int, end_time: str) -> dict:
        return {
            "rec_no": rec_no,
            "edt": end_time,
            "exported_at": datetime(2021, 3, 3, 0, 0, 1, 500_000, tzinfo=UTC),
        }

    late_record = make_record(1, "2021-03-02 00:00:00")
    invalid_time_records = [
        make_record(63, "1970-01-01 00:00:00"),
        make_record(-1, "-"),
    ]
    second_batch = make_export_records(
        late_record, make_record(65, "2021-03-02 00:00:01"), *invalid_time_records
    )
    deliver(
        lambda records_df: ExportLag(spark, output).start(records_df),
        make_export_records(late_record),
        second_batch,
    )
    assert collect_rows(ExportLag(spark, output).read()) == [
        (date(2021, 3, 3), 4, 2, 1, 86_401)
    ]


@pytest.mark.parametrize("files", [1, 5])
def test_replay_delivers_all_rows_across_micro_batches(
    spark, workspace, tmp_path, output, files
):
    spark.range(30, numPartitions=files).write.parquet(str(tmp_path / "table"))
    batches = []

    def start_job(stream_df):
        return start(
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: batches.append(collect_values(batch_df, "id"))
            ),
            output,
        )

    Replay.of_table(str(tmp_path / "table"), workspace).run(start_job, stop_after=1)
    assert len(batches) == 3 and sorted(sum(batches, [])) == list(range(30))
    assert bool(data_files(workspace.path)) == (files == 1)
