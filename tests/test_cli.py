"""Tests for the command-line interface."""

import stat

import pyarrow.parquet as pq
import pytest

from jobmill.cli import main
from jobmill.plans.publish import SALT_ENV_VAR
from jobmill.queries.catalogue import get_all_queries
from tests.samples import (
    HEADER,
    SALT,
    make_csv_line,
    make_export_records,
    make_raw_jobs,
    write_lines,
    write_parquet,
)


@pytest.fixture
def jobmill(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_publish_then_dictionary_and_combine(jobmill, tmp_path):
    dump = write_lines(
        tmp_path / "dump.csv", [HEADER, make_csv_line(), make_csv_line(ec="x")]
    )
    dataset = tmp_path / "dataset"
    stdout = jobmill(
        "publish",
        dump,
        dataset,
        "--encoder",
        "stand-in",
        "--salt-file",
        tmp_path / "salt",
    )
    assert "rows=1" in stdout and (tmp_path / "salt").read_text().strip() not in stdout
    assert stat.S_IMODE((tmp_path / "salt").stat().st_mode) == 0o600

    jobmill("dictionary", dataset, tmp_path / "columns.md")
    assert "| split |" in (tmp_path / "columns.md").read_text()
    dataset_copy = write_parquet(tmp_path / "copy.parquet", pq.read_table(dataset))
    jobmill("combine", tmp_path / "both", dataset, dataset_copy)
    assert sorted(pq.read_table(tmp_path / "both")["run"].to_pylist()) == [
        "run_1",
        "run_2",
    ]


def test_store_then_merge(jobmill, tmp_path, monkeypatch):
    monkeypatch.setenv(SALT_ENV_VAR, SALT)
    dump = write_parquet(tmp_path / "dump.parquet", make_raw_jobs({}, {"sdt": ""}))
    export = write_parquet(
        tmp_path / "export.parquet", make_export_records({"rec_no": 1, "ec": "7"})
    )
    assert "missing" in jobmill(
        "quarantine", dump, tmp_path / "kept", tmp_path / "rejected"
    )
    jobmill("store", dump, tmp_path / "jobs")
    jobmill("merge", export, tmp_path / "jobs", tmp_path / "unmatched")
    assert pq.read_table(tmp_path / "jobs")["ec"].to_pylist() == [7]


def test_monthly_release_then_report_and_baselines(jobmill, tmp_path):
    for month in ("03", "04"):
        write_lines(
            tmp_path / "exports" / f"data_2021_{month}_01.csv",
            [HEADER, make_csv_line()],
        )
    months_dir = tmp_path / "release" / "months"
    jobmill(
        "monthly-release",
        tmp_path / "exports",
        months_dir.parent,
        tmp_path / "private",
        "--encoder",
        "stand-in",
    )
    jobmill("report", months_dir, tmp_path / "report")
    assert pq.read_table(tmp_path / "report" / "overall" / "jobs").to_pylist() == [
        {"ym": "21_03", "jobs": 2}
    ]
    assert "accuracy" in jobmill(
        "baselines", months_dir, tmp_path / "results", "--test-months", "21_04"
    )


def test_take_in_prints_ingestion_log(jobmill, tmp_path):
    write_lines(tmp_path / "inbox" / "march.csv", [HEADER, make_csv_line()])
    assert "march.csv" in jobmill("take-in", tmp_path / "inbox", tmp_path / "intake")


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(get_all_queries()) <= set(capsys.readouterr().out.splitlines())


def test_query_by_name(jobmill, data_dir, tmp_path):
    assert "[100K, 1M)" in jobmill(
        "query", "jobs_by_node_bucket", data_dir, "--output", tmp_path / "result"
    )
    assert pq.read_table(tmp_path / "result").num_rows == 6


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["publish", "dump.csv", "out", "--encoder", "stand-in"], "Give --salt-file"),
        (["publish", "dump.csv", "out"], "needs the folder of a sentence model"),
        (["query", "nonsense", "data"], "choose one of .*clean_jobs"),
    ],
)
def test_invalid_arguments_exit_with_error_message(jobmill, arguments, message):
    with pytest.raises(SystemExit, match=message):
        jobmill(*arguments)
