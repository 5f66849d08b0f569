"""Tests for the temporal train/test split, checked against a reference that sorts all arrival times."""

import math
import random

import pyarrow as pa
import pytest

from jobmill.operators import splits
from jobmill.operators.splits import (
    SplitPoint,
    NoJobsError,
    find_split_points,
    with_temporal_split,
)
from jobmill.queries import sql_fragments as sql
from jobmill.queries.publishing import approx_split_threshold
from tests.comparison import run_sql, collect_values
from tests.samples import make_raw_jobs, write_parquet

RATIOS = (0.001, 0.07, 0.3, 0.5, 0.8, 0.999)


def make_edge_case_arrivals() -> list[str]:
    """Return skewed arrival times (a third in the same second), including shared prefixes and invalid timestamps."""
    randrange = random.Random(1).randrange
    random_times = [
        f"2021-03-0{randrange(1, 5)} {randrange(24):02}:{randrange(60):02}:00"
        for _ in range(300)
    ]
    suffixed = [f"2021-03-02 12:00:00{'+' * randrange(40)}" for _ in range(90)]
    return [
        *random_times,
        *["2021-03-02 12:00:00"] * 200,
        *suffixed,
        "-",
        "2021",
        "2021-03-02T01",
        "～",
        "\U0001f600",
    ]


def reference_split_point(arrivals: list[str], ratio: float) -> SplitPoint:
    rank = math.ceil(len(arrivals) * ratio)
    threshold = sorted(arrivals, key=str.encode)[rank - 1]
    return SplitPoint(
        rank,
        threshold,
        sum(arrival <= threshold for arrival in arrivals),
        len(arrivals),
    )


def make_arrivals_df(spark, arrivals: list[str]):
    return spark.createDataFrame(pa.table({"adt": pa.array(arrivals, pa.string())}))


@pytest.mark.parametrize("most_buckets", [100_000, 60])
def test_split_points_are_exact(spark, monkeypatch, most_buckets):
    monkeypatch.setattr(splits, "_MOST_BUCKETS", most_buckets)
    arrivals = make_edge_case_arrivals()
    assert find_split_points(make_arrivals_df(spark, arrivals), RATIOS) == [
        reference_split_point(arrivals, ratio) for ratio in RATIOS
    ]


def test_rank_is_computed_in_double_precision(spark):
    (split_point,) = find_split_points(
        make_arrivals_df(spark, [f"{i:03}" for i in range(100)]), [0.07]
    )
    assert split_point.rank == 8


def test_ties_at_threshold_are_assigned_to_train_set(spark):
    split_df = with_temporal_split(
        make_arrivals_df(spark, ["a", "b", "b", "b", "c"]), 0.3
    )
    assert collect_values(split_df.filter("split = 'test'"), "adt") == ["c"]


@pytest.mark.parametrize("ratio", [0, 1, -0.5, math.nan])
def test_ratio_must_be_strictly_between_zero_and_one(spark, ratio):
    with pytest.raises(ValueError, match="strictly between"):
        with_temporal_split(make_arrivals_df(spark, ["a"]), ratio)


def test_split_with_empty_input(spark, tmp_path):
    with pytest.raises(NoJobsError):
        find_split_points(make_arrivals_df(spark, []), [0.8])
    assert with_temporal_split(make_arrivals_df(spark, [])).isEmpty()
    write_parquet(tmp_path / "job_dump.parquet", make_raw_jobs({"adt": ""}))
    assert approx_split_threshold(spark, str(tmp_path)).isEmpty()


def test_approx_threshold_rank_error_is_within_tolerance(spark, data_dir, tmp_path):
    write_parquet(
        tmp_path / "job_dump.parquet",
        make_raw_jobs(*({"adt": arrival} for arrival in make_edge_case_arrivals())),
    )
    dump_arrivals = run_sql(f"SELECT adt FROM {sql.VALID_DUMP}", data_dir)[
        0
    ].to_pylist()
    for input_dir, arrivals in [
        (str(tmp_path), make_edge_case_arrivals()),
        (data_dir, dump_arrivals),
    ]:
        ((threshold, train_rows, total_rows),) = approx_split_threshold(
            spark, input_dir
        ).collect()
        assert threshold in arrivals and total_rows == len(arrivals)
        assert (
            train_rows
            == sum(arrival <= threshold for arrival in arrivals)
            >= 0.799 * total_rows
        )
        assert sum(arrival < threshold for arrival in arrivals) <= 0.801 * total_rows
