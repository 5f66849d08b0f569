"""Tests for metrics, baseline experiments, model selection and scoring."""

import numpy as np
import pytest
from jobmill.models.examples import build_examples
from jobmill.plans.experiments import run_baselines, score_dataset
from jobmill.queries import prediction
from jobmill.queries import sql_fragments as sql
from tests.comparison import collect_rows
from tests.samples import make_padded_vector, make_released_jobs


def make_user_job(user_id: int, month: str) -> dict:
    """Build a job whose power and duration are linear in the user ID and whose classes alternate every ten IDs."""
    return {
        "usr": f"usr_{user_id}",
        "file_name": f"{month}.parquet",
        "avgpcon": 50.0 + user_id,
        "duration": 60.0 * user_id,
        "exit_state": ("completed", "failed")[user_id // 10 % 2],
        "pclass": ("compute-bound", "memory-bound")[user_id // 10 % 2],
    }


@pytest.fixture(scope="module")
def release(spark):
    months = enumerate(["21_03", "21_04", "23_06"])
    jobs = [
        make_user_job(10 * group + offset, month)
        for offset, month in months
        for group in range(8)
    ]
    return spark.createDataFrame(make_released_jobs(*jobs, {"nnuma": 0}))


def test_rejects_malformed_test_month(release):
    with pytest.raises(ValueError, match="unlike 2023-06"):
        build_examples(release, ["23_05", "2023-06"])


def test_baselines_write_a_report_per_encoding_and_task(release, tmp_path):
    scores = run_baselines(
        release, str(tmp_path), test_months=["21_04", "23_06"]
    ).scores
    assert set(collect_rows(scores, "encoding", "train_rows", "test_rows")) == {
        ("int_anon", 8, 16)
    }
    assert {
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*/task=*")
    } == {
        "classes/encoding=int_anon/task=ec",
        "classes/encoding=int_anon/task=pclass",
        "errors/encoding=int_anon/task=avgpcon",
        "errors/encoding=int_anon/task=duration",
    }


def test_available_encodings_depend_on_release_columns_and_labels(
    spark, release, tmp_path
):
    with pytest.raises(ValueError, match="sb_anon needs the column embedding_anon"):
        run_baselines(release, str(tmp_path), encodings=["sb_anon"])
    salted_job = {"usr": "usr_9f3a", "embedding": make_padded_vector(1)}
    migrated_df = spark.createDataFrame(
        make_released_jobs(salted_job, salted_job | {"file_name": "23_06.parquet"})
    )
    assert set(
        collect_rows(
            run_baselines(migrated_df, str(tmp_path)).scores, "encoding", "test_rows"
        )
    ) == {("sb", 1)}
    with pytest.raises(ValueError, match="needs numbered labels"):
        run_baselines(migrated_df, str(tmp_path), encodings=["int_anon"])
    with pytest.raises(ValueError, match="no split column"):
        score_dataset(migrated_df, str(tmp_path))
