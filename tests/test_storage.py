"""Tests that stored tables recover from interrupted writes and that caller-owned files are never deleted."""

from itertools import chain, repeat
from pathlib import Path
from types import SimpleNamespace

import pytest

from jobmill.operators import relational
from jobmill.session import run_concurrently, create_small_df
from jobmill.storage.batch_table import BatchTable
from jobmill.storage.files import REPLACED_FOLDER, HadoopFileSystem
from jobmill.storage.monthly_table import MonthlyTable
from jobmill.storage.sinks import write_table
from jobmill.storage.workspace import Workspace, get_shared_folder
from tests.comparison import collect_rows, collect_values
from tests.samples import SimulatedFailure, read_all_parquet_text, data_files, stop


def jobs(spark, *rows: tuple[str, str]):
    return create_small_df(spark, rows, "jid string, ym string")


def test_overwrite_backs_up_previous_table(spark, tmp_path):
    write_table(jobs(spark, ("older", "21_03")), str(tmp_path / "table"))
    assert collect_values(
        write_table(jobs(spark, ("newer", "21_03")), str(tmp_path / "table")), "jid"
    ) == ["newer"]
    assert "older" in read_all_parquet_text(tmp_path / REPLACED_FOLDER)
    assert {path.name for path in tmp_path.iterdir()} == {"table", REPLACED_FOLDER}


def test_failed_overwrite_leaves_table_unchanged(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(jobs(spark, ("older", "21_03")), path)
    with pytest.raises(Exception, match="cut short"):
        write_table(
            spark.range(1).selectExpr("string(raise_error('cut short')) AS jid"), path
        )
    assert collect_values(spark.read.parquet(path), "jid") == ["older"]
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


@pytest.mark.parametrize("target", ["", "thesis.txt"])
def test_unrelated_files_are_not_overwritten(spark, tmp_path, target):
    (tmp_path / "thesis.txt").write_text("years of work")
    with pytest.raises(FileExistsError):
        write_table(jobs(spark), str(tmp_path / target))
    assert (tmp_path / "thesis.txt").read_text() == "years of work"


def test_workspace_cleanup_removes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "neighbour").touch()
    with pytest.raises(SimulatedFailure), Workspace(spark, str(tmp_path)) as workspace:
        workspace.stage(jobs(spark, ("a", "21_03")))
        raise SimulatedFailure
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]


def test_workspaces_of_other_applications_are_listed_but_not_deleted(spark, tmp_path):
    (tmp_path / "_jobmill-killed-1").mkdir()
    with Workspace(spark, str(tmp_path)) as workspace:
        assert [Path(folder).name for folder in workspace.foreign_folders()] == [
            "_jobmill-killed-1"
        ]
    assert (tmp_path / "_jobmill-killed-1").exists()


def test_workspace_uses_configured_checkpoint_dir(spark, workspace):
    assert Path(workspace.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_checkpoint_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(SimulatedFailure):
        run_concurrently(spark, stop, lambda: counts.append(spark.range(5).count()))
    assert counts == [5]


def test_batch_writes_are_idempotent_and_visible_only_when_committed(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), "jid string, ym string")
    assert table.read().isEmpty()
    for batch_id, jid in [(0, "first"), (0, "again"), (10, "torn")]:
        table.write(batch_id, jobs(spark, (jid, "")))
    (tmp_path / "table" / "batch=10" / "_SUCCESS").unlink()
    assert collect_values(table.read(), "jid") == ["first"]
    table.write(10, jobs(spark, ("mended", "")))
    assert collect_values(table.read(), "jid") == ["first", "mended"]
    assert collect_values(table.read_latest(), "jid") == ["mended"]


@pytest.mark.parametrize("broadcast_limit", [2**26, 0])
def test_partitions_with_special_values_round_trip_and_can_be_emptied(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", broadcast_limit)
    rows = [
        (f"job {i}", month)
        for i, month in enumerate(["", "00001", "21/03", "a:b%20", "é +*}"])
    ]
    table = MonthlyTable(spark, str(tmp_path / "jobs")).create(jobs(spark, *rows))
    assert collect_rows(table.read()) == rows
    updated_rows = [(jid, "21_04") for jid, _ in rows]
    table.upsert(jobs(spark, *updated_rows), "jid")
    assert collect_rows(table.read()) == updated_rows


def test_upsert_rewrites_only_files_with_matched_rows(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path / "jobs")).create(
        jobs(spark, ("old", "21_03"))
    )
    initial_files = data_files(table.path)
    for _ in range(2):
        table.upsert(jobs(spark, ("new", "21_03")), "jid")
    assert collect_values(table.read(), "jid") == ["new", "old"]
    assert set(initial_files) < set(data_files(table.path))


@pytest.mark.parametrize("renames_before_stop", range(6))
def test_interrupted_upsert_recovers_without_data_loss(
    spark, tmp_path, monkeypatch, renames_before_stop
):
    unchanged_rows = [
        (None, "21_04"),
        ("in another file", "21_05"),
        ("in the same file", "21_03"),
    ]
    initial_df = jobs(
        spark, ("moves", "21_03"), ("moves", "21_03"), *unchanged_rows
    ).coalesce(1)
    table = MonthlyTable(spark, str(tmp_path / "jobs")).create(initial_df)
    unchanged_files = data_files(tmp_path / "jobs" / "ym=21_05")
    updates_df = jobs(spark, ("moves", "21_04"), ("new", "21_06"))

    rename_effects = chain(
        repeat(HadoopFileSystem.rename, renames_before_stop), repeat(stop)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(
            HadoopFileSystem, "rename", lambda *args: next(rename_effects)(*args)
        )
        table.upsert(updates_df, "jid")

    if renames_before_stop:
        with pytest.raises(RuntimeError, match="unfinished"):
            table.read()
        table.recover()
    else:
        assert collect_rows(table.read()) == collect_rows(initial_df)
        table.upsert(updates_df, "jid")
    assert collect_rows(table.read()) == [
        *unchanged_rows,
        ("moves", "21_04"),
        ("new", "21_06"),
    ]
    assert data_files(tmp_path / "jobs" / "ym=21_05") == unchanged_files
