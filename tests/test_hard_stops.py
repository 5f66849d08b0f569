"""Tests that rerunning a job killed between task commit and job commit does not duplicate rows."""

import contextlib
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from jobmill.plans import updates
from jobmill.storage.monthly_table import MonthlyTable
from jobmill.streaming.corrections import LatestJobs
from jobmill.streaming.feeds import arriving_parquet
from tests.comparison import collect_rows, collect_values
from tests.samples import (
    SALT,
    SimulatedFailure,
    make_export_records,
    make_raw_jobs,
    write_parquet,
)


@pytest.fixture
def killed_then_rerun(monkeypatch):
    """Provide a function that crashes a job and then reruns it.

    The first write under `table_path` fails after its tasks commit but before the job commits.
    """
    original_save = DataFrameWriter.save

    def run(job, table_path: str) -> None:
        def fail_before_commit(writer, path):
            if not path.startswith(table_path):
                return original_save(writer, path)
            original_save(
                writer, f"{path}/_temporary/0/task_202101010000000000_0001_m_000000"
            )
            raise SimulatedFailure

        with monkeypatch.context() as patch, contextlib.suppress(
            SimulatedFailure, StreamingQueryException
        ):
            patch.setattr(DataFrameWriter, "save", fail_before_commit)
            job()
        assert list(Path(table_path).rglob("task_*/*/part-*"))
        job()
        assert not list(Path(table_path).rglob("task_*"))

    return run


@pytest.mark.parametrize("merges", [False, True])
def test_rerun_writes_new_jobs_exactly_once(spark, tmp_path, killed_then_rerun, merges):
    table = updates.initialize_job_table(
        MonthlyTable(spark, str(tmp_path / "jobs")),
        spark.createDataFrame(make_raw_jobs({})),
        SALT,
    )
    export = spark.createDataFrame(make_export_records({"rec_no": 7, "jid": "new"}))
    if merges:
        killed_then_rerun(
            lambda: updates.merge_export(
                table, export, SALT, str(tmp_path / "unmatched")
            ),
            table.path,
        )
    else:
        killed_then_rerun(
            lambda: updates.append_new_jobs(table, export, SALT), table.path
        )
    assert collect_values(table.read(), "rec_no") == [None, 7]


def test_restarted_stream_writes_version_exactly_once(
    spark, tmp_path, killed_then_rerun
):
    schema = spark.read.parquet(
        write_parquet(
            tmp_path / "inbox" / "a.parquet", make_export_records({"rec_no": 7})
        )
    ).schema
    latest_jobs = LatestJobs(spark, f"{tmp_path}/latest")
    stream_df = arriving_parquet(spark, f"{tmp_path}/inbox", schema)
    killed_then_rerun(
        lambda: latest_jobs.start(stream_df, SALT).awaitTermination(),
        latest_jobs.table.path,
    )
    assert collect_rows(latest_jobs.table.read(), "rec_no", "versions") == [(7, 1)]


def test_version_is_counted_once_after_crash_between_table_and_log_commits(
    spark, tmp_path, killed_then_rerun
):
    first = {"rec_no": 7, "jid": "a"}
    second = {"rec_no": 8, "jid": "a"}
    schema = spark.read.parquet(
        write_parquet(tmp_path / "inbox" / "a.parquet", make_export_records(first))
    ).schema
    latest_jobs = LatestJobs(spark, f"{tmp_path}/latest")
    stream_df = arriving_parquet(spark, f"{tmp_path}/inbox", schema)
    latest_jobs.start(stream_df, SALT).awaitTermination()
    write_parquet(tmp_path / "inbox" / "b.parquet", make_export_records(first, second))
    killed_then_rerun(
        lambda: latest_jobs.start(stream_df, SALT).awaitTermination(),
        latest_jobs.log.path,
    )
    files_before_replay = collect_rows(latest_jobs.table.data_files())

    write_parquet(tmp_path / "inbox" / "c.parquet", make_export_records(first, second))
    latest_jobs.start(stream_df, SALT).awaitTermination()
    assert collect_rows(latest_jobs.table.read(), "rec_no", "versions") == [(8, 2)]
    assert collect_rows(latest_jobs.table.data_files()) == files_before_replay
