"""Tests for compaction, user data deletion and reconciliation. All users and job names are synthetic."""

import json
import math
from itertools import chain, repeat

import pyarrow as pa
import pytest

from jobmill.plans import upkeep
from jobmill.plans.label_store import LabelStore
from jobmill.plans.vector_store import VectorStore
from jobmill.queries import sql_fragments as sql
from jobmill.queries.labels import EXTEND_LABEL_MAPS_SQL
from jobmill.queries.streams import STREAM_ENCODE_NEW_TEXTS_SQL
from jobmill.queries.upkeep import compact_stores
from jobmill.session import create_small_df
from jobmill.storage import journalled_table
from jobmill.storage.files import HadoopFileSystem
from jobmill.storage.journalled_table import JournalledTable
from jobmill.storage.sinks import parquet_writer
from tests.comparison import assert_same_rows, collect_rows, run_sql, collect_values
from tests.samples import (
    SimulatedFailure,
    read_all_parquet_text,
    data_files,
    make_export_records,
    make_padded_vector,
    make_released_jobs,
    stop,
)

BATCH = [(None, "a%b"), ("x", "a%b"), ("x", "a%b"), ("y", "")]


@pytest.fixture
def fragmented(spark, tmp_path):
    """Return a table with two partitions of two files each (one per batch) and one single-file partition."""
    table = JournalledTable(spark, str(tmp_path / "jobs"), "ym")
    for batch_id, rows in enumerate([BATCH, [*BATCH, ("z", "single")]]):
        table.append_batch(
            create_small_df(spark, rows, "jid string, ym string").coalesce(1),
            batch_id,
            gathered=True,
        )
    return table


def test_compaction_preserves_rows_and_batch_replay_is_idempotent(spark, fragmented):
    expected_rows = collect_rows(fragmented.read())
    single_partition_files = data_files(f"{fragmented.path}/ym=single")
    assert collect_values(
        upkeep.compact_table(fragmented, file_bytes=10), "files_after"
    ) == [1, 2, 2]
    report_df = upkeep.compact_table(JournalledTable.at(spark, fragmented.path))
    assert collect_rows(report_df) == [("", 2, 1), ("a%b", 2, 1), ("single", 1, 1)]
    fragmented.append_batch(create_small_df(spark, BATCH, "jid string, ym string"), 1)
    assert (
        collect_rows(fragmented.read()) == expected_rows
        and data_files(f"{fragmented.path}/ym=single") == single_partition_files
    )


def test_compaction_does_not_read_already_compacted_partitions(fragmented):
    (data_file,) = data_files(f"{fragmented.path}/ym=single")
    # Deliberately corrupt the file so that any attempt to read it as Parquet fails.
    data_file.write_bytes(b"unreadable")
    assert collect_rows(upkeep.compact_table(fragmented)) == [
        ("", 2, 1),
        ("a%b", 2, 1),
        ("single", 1, 1),
    ]
    assert data_file.read_bytes() == b"unreadable"


def test_compaction_handles_edge_case_partition_values(spark, tmp_path):
    table = JournalledTable(spark, str(tmp_path / "jobs"), "ym")
    partitions = ["01", "1", "a b+c/d=é"]
    batch_df = create_small_df(
        spark,
        [(None, ym) for ym in [None, "", *partitions] * 2],
        "jid string, ym string",
    ).coalesce(1)
    for df in (batch_df, batch_df.limit(0), batch_df):
        table.append(df, gathered=True)
    expected_rows = table.read().toArrow()
    assert collect_rows(upkeep.compact_table(table)) == [
        (partition, 2, 1) for partition in ["", *partitions]
    ]
    assert_same_rows(table.read(), expected_rows)
    file_sizes = sorted(file.stat().st_size for file in data_files(table.path))
    assert collect_values(table.data_files(), "bytes") == file_sizes


def test_compaction_of_empty_table_is_noop(spark, tmp_path):
    df = create_small_df(spark, [("x", "a")], "jid string, ym string")
    table = JournalledTable(spark, str(tmp_path / "jobs"), "ym").create(df.limit(0))
    assert collect_rows(upkeep.compact_table(table)) == []
    table.append(df)
    table.remove(df.select("jid"))
    assert collect_rows(upkeep.compact_table(table)) == []


@pytest.mark.parametrize("renames_before_stop", [0, 2, 5])
def test_interrupted_compaction_completes_on_retry(
    fragmented, monkeypatch, renames_before_stop
):
    expected_rows = collect_rows(fragmented.read())
    side_effects = chain(
        repeat(HadoopFileSystem.rename, renames_before_stop), repeat(stop)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(
            HadoopFileSystem, "rename", lambda *args: next(side_effects)(*args)
        )
        fragmented.compact()
    fragmented.compact()
    assert (
        collect_rows(fragmented.read()) == expected_rows
        and len(data_files(fragmented.path)) == 3
    )


def test_compaction_keeps_original_files_if_rewrite_loses_rows(fragmented, monkeypatch):
    expected_rows = collect_rows(fragmented.read())
    monkeypatch.setattr(
        journalled_table, "parquet_writer", lambda df: parquet_writer(df.distinct())
    )
    with pytest.raises(RuntimeError, match="differ from the old ones"):
        fragmented.compact()
    assert collect_rows(fragmented.read()) == expected_rows


def test_streams_resume_after_compaction(spark, data_dir):
    actual = compact_stores(spark, data_dir).toArrow()
    expected_sql = f"""
        SELECT store, section, count(*) AS row_count, count(DISTINCT value) AS distinct_values
        FROM (
            SELECT 'jobs' AS store, {sql.MONTH} AS section, jid AS value FROM {sql.VALID_DUMP}
            UNION ALL SELECT 'labels', feature, clear_value FROM label_map
            UNION ALL SELECT 'labels', feature, clear_value FROM ({EXTEND_LABEL_MAPS_SQL})
            UNION ALL SELECT 'vectors', 'all', embed_text FROM text_vectors
            UNION ALL SELECT 'vectors', 'all', embed_text FROM ({STREAM_ENCODE_NEW_TEXTS_SQL}))
        GROUP BY ALL"""
    assert_same_rows(
        actual.drop_columns(["files_before", "files_after"]),
        run_sql(expected_sql, data_dir),
    )
    totals = actual.to_pandas().groupby("store").sum()
    assert (
        set(actual["files_after"].to_pylist()) == {1}
        and (totals.files_after < totals.files_before).all()
    )


@pytest.mark.parametrize("removals_before_stop", [1, 3])
def test_withdrawal_deletes_only_data_exclusive_to_user(
    spark, workspace, tmp_path, monkeypatch, removals_before_stop
):
    withdrawn_job = {"usr": "usr_1", "jid": "jid_1", "jnam": "jnam_1"}
    released_jobs = make_released_jobs(
        withdrawn_job,
        withdrawn_job | {"jnam": "jnam_0"},
        {},
        {"file_name": "21_04.parquet"},
    )
    clear_values = {
        "usr_0": "Leaver,x",
        "usr_1": "leaver,x",
        "jid_1": "leaver-7",
        "jnam_0": "common",
        "jnam_1": "leaver-job",
    }
    label_rows = [
        (label, label.split("_")[0], value)
        for label, value in (clear_values | {"jnam_2": "unused"}).items()
    ]
    texts = ["leaver,x", "leaver,x,common", "leaver,xy", "Leaver,x,common"]
    label_map_df = create_small_df(
        spark, label_rows, "label string, feature string, clear_value string"
    )
    embeddings_df = spark.createDataFrame(
        pa.table({"embed_text": texts, "embedding": [make_padded_vector()] * 4})
    )
    stores = jobs_table, label_store, vector_store = (
        JournalledTable(spark, f"{tmp_path}/jobs", "file_name").create(
            spark.createDataFrame(released_jobs)
        ),
        LabelStore(spark, f"{tmp_path}/maps").create(label_map_df),
        VectorStore(spark, f"{tmp_path}/vectors").create(embeddings_df),
    )
    unaffected_files = data_files(f"{jobs_table.path}/file_name=21_04.parquet")

    side_effects = chain(
        repeat(JournalledTable.remove, removals_before_stop), repeat(stop)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(
            JournalledTable, "remove", lambda *args: next(side_effects)(*args)
        )
        upkeep.withdraw_users(*stores, ["leaver,x", "unknown"])
    upkeep.withdraw_users(*stores, ["leaver,x", "unknown"])

    assert collect_values(jobs_table.read(), "row_id") == [2, 3] and set(
        unaffected_files
    ) < set(data_files(jobs_table.path))
    assert collect_values(label_store.read(), "label") == ["jnam_0", "jnam_2", "usr_0"]
    assert collect_values(vector_store.read(), "embed_text") == [
        "Leaver,x,common",
        "leaver,xy",
    ]
    assert "usr_1" not in read_all_parquet_text(
        jobs_table.path
    ) and "leaver" not in read_all_parquet_text(label_store.table.path)
    new_user_result = label_store.extend(
        spark.createDataFrame(make_export_records({"rec_no": 1})), workspace
    )
    assert collect_values(new_user_result.labelled, "usr") == ["usr_2"]


def test_reconcile_reports_differences_per_job(spark, tmp_path):
    schema = "jid string, adt string, usr string, econ double, embedding array<float>"
    common_rows = [("same", "t", None, math.nan, [1.0])] * 2
    monthly_rows = [
        *common_rows,
        (None, "t", None, 1.0, [1.0]),
        ("swapped", "t", "a", 1.0, None),
        ("swapped", "t", "b", 2.0, None),
    ]
    single_rows = [
        *common_rows,
        (None, "t", "", 1.0, [2.0]),
        ("swapped", "t", "a", 2.0, None),
        ("swapped", "t", "b", 1.0, None),
    ]
    monthly_rows += [("fewer", "t", "a", 1.0, None)]
    single_rows += [("fewer", "t", "a", 1.0, None)] * 2 + [
        ("same", "u", "a", 1.0, None)
    ]
    input_dfs = create_small_df(spark, monthly_rows, schema).selectExpr(
        "*", "1 AS ym"
    ), create_small_df(spark, single_rows, schema)
    assert collect_rows(upkeep.reconcile(*input_dfs, str(tmp_path)).differences) == [
        (None, "t", 1, 1, 0, "usr,embedding"),
        ("fewer", "t", 1, 2, 1, ""),
        ("same", "u", 0, 1, 0, ""),
        ("swapped", "t", 2, 2, 0, ""),
    ]
    assert list(json.loads((tmp_path / "totals.json").read_text()).values()) == [
        3,
        3,
        5,
        ["ym"],
        [],
    ]
