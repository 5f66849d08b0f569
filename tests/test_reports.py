"""Tests for workload reports, audits and approximate aggregations."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from jobmill.operators import distributions
from jobmill.operators.audits import audit_embedding_leaks
from jobmill.operators.distributions import with_arrival_month, compute_workload_counts
from jobmill.plans.reports import report_on_dataset
from jobmill.queries.reports import (
    approx_distinct_identifiers,
    approx_monthly_quantiles,
)
from jobmill.session import create_small_df
from tests.comparison import collect_rows, collect_values
from tests.samples import make_padded_vector, make_released_jobs, write_parquet

_COUNTS_SCHEMA = "report string, ym string, bucket string, jobs bigint"


def counts_of(spark, *jobs: dict):
    return compute_workload_counts(
        with_arrival_month(spark.createDataFrame(make_released_jobs(*jobs)))
    )


def test_duration_histograms_match_numpy(spark):
    durations_by_month = {
        f"to {upper}": range(upper + 1) for upper in (0, 1, 14, 28, 55, 56, 110, 290)
    } | {"odd": [-7, 3, 10**12]}
    counts = [
        ("duration", month, str(minutes), 2)
        for month, values in durations_by_month.items()
        for minutes in values
    ]
    bins = collect_rows(
        distributions.compute_duration_histograms(
            create_small_df(spark, counts, _COUNTS_SCHEMA)
        )
    )
    for month, values in durations_by_month.items():
        bin_counts, edges = np.histogram(values, bins=50)
        expected = [
            (month, i, edges[i], edges[i + 1], 2 * bin_counts[i]) for i in range(50)
        ]
        assert [row for row in bins if row[0] == month] == expected


def test_top_exit_codes_break_ties_by_lower_code_and_always_include_others(spark):
    jobs = [{"ec": code} for code in (100, 20, 3, 7, 7)] + [
        {"adt": "2021-04-01 00:00:00"}
    ]
    assert collect_rows(
        distributions.get_top_exit_codes(counts_of(spark, *jobs), places=2)
    ) == [
        ("21_03", 1, "7", 2),
        ("21_03", 2, "3", 1),
        ("21_03", 3, "Others", 2),
        ("21_04", 1, "0", 1),
        ("21_04", 3, "Others", 0),
    ]


def test_implausible_power_and_infinite_duration_are_excluded_only_from_affected_reports(
    spark,
):
    assert collect_values(counts_of(spark, {"nnuma": 0}), "report") == [
        "duration",
        "ec",
    ]
    non_duration_reports = set(distributions.REPORTS) - set(
        distributions.DURATION_REPORTS
    )
    assert (
        set(collect_values(counts_of(spark, {"duration": math.inf}), "report"))
        == non_duration_reports
    )


def test_stacked_counts_include_every_category_in_every_month(spark):
    counts_df = counts_of(
        spark,
        {},
        {},
        {"exit_state": "failed"},
        {"adt": "2021-04", "exit_state": "failed"},
    )
    assert collect_rows(
        distributions.compute_stacked_class_counts(counts_df)
        .filter("dimension = 'exit_state'")
        .drop("dimension")
    ) == [
        ("21_03", "completed", 2, 0, 2, 3),
        ("21_03", "failed", 1, 2, 2, 3),
        ("21_04", "completed", 0, 0, 2, 1),
        ("21_04", "failed", 1, 0, 2, 1),
    ]


def test_rerun_overwrites_report(spark, tmp_path):
    for month in ("03", "04"):
        dataset_path = write_parquet(
            tmp_path / f"{month}.parquet",
            make_released_jobs({"adt": f"2021-{month}-01 00:00:00"}),
        )
        report_on_dataset(spark, dataset_path, str(tmp_path / "report"))
    for table in (
        "monthly/exit_codes",
        "monthly/durations",
        "monthly/power",
        "overall/jobs",
        "overall/classes",
    ):
        assert set(pq.read_table(tmp_path / "report" / table)["ym"].to_pylist()) == {
            "21_04"
        }
    row_counts = {"nodes": 6, "durations": 50, "power": 3, "exit_states": 1}
    assert {
        table: pq.read_table(tmp_path / "report" / "overall" / table).num_rows
        for table in row_counts
    } == row_counts


def test_one_known_embedding_links_all_jobs_of_same_user(spark):
    release = make_released_jobs(
        {"embedding": make_padded_vector(1, 0.0)},
        {"embedding": make_padded_vector(2), "file_name": "21_04.parquet"},
        {"embedding": make_padded_vector(1, 1e-30), "usr": "usr_1"},
    )
    known_embeddings = make_released_jobs(
        {"embedding": make_padded_vector(1, -0.0)},
        {"embedding": make_padded_vector(1, 0.0)},
    ).select(["embedding"])
    leaks_df = audit_embedding_leaks(
        spark.createDataFrame(release), spark.createDataFrame(known_embeddings)
    )
    assert collect_rows(leaks_df) == [
        ("21_03.parquet", 2, 1, 1, 1),
        ("21_04.parquet", 1, 0, 1, 1),
    ]


@pytest.fixture(scope="module")
def crowded_archive(tmp_path_factory):
    """Write an archive with duplicates, invalid readings and too many distinct values for the sketches to be exact."""
    rng = np.random.default_rng(3)
    jobs = [
        {
            "file_name": f"21_0{3 + i % 3}.parquet",
            "adt": f"2021-0{3 + i % 2}-01 00:00:00",
            "jid": f"jid_{rng.integers(40_000)}",
            "usr": f"usr_{i % 7}",
            "duration": float(
                rng.choice(
                    [rng.lognormal(6, 2), 60, math.nan, -5], p=[0.6, 0.3, 0.05, 0.05]
                )
            ),
            "avgpcon": rng.uniform(0, 320),
        }
        for i in range(30_000)
    ]
    archive_dir = tmp_path_factory.mktemp("crowded")
    archive = make_released_jobs(*jobs, {"adt": "-"})
    write_parquet(archive_dir / "job_archive.parquet", archive)
    return str(archive_dir), archive.to_pylist()


def test_approx_distinct_counts_are_within_five_percent(spark, crowded_archive):
    archive_dir, jobs = crowded_archive
    estimates = approx_distinct_identifiers(spark, archive_dir).collect()
    assert len(estimates) == 9
    for row in estimates:
        monthly_values = [
            job[row.feature] for job in jobs if job["file_name"] == row.file_name
        ]
        cumulative_values = {
            job[row.feature] for job in jobs if job["file_name"] <= row.file_name
        }
        assert row.jobs == len(monthly_values)
        assert (row.in_month, row.to_date) == pytest.approx(
            (len(set(monthly_values)), len(cumulative_values)), rel=0.05
        )


def test_approx_quantile_rank_error_is_within_half_a_percentage_point(
    spark, crowded_archive
):
    archive_dir, jobs = crowded_archive
    values = defaultdict(list)
    for job in jobs:
        for month in (job["adt"][2:7].replace("-", "_"), "all"):
            if math.isfinite(job["duration"]):
                values["duration", month].append(job["duration"])
            if 10 < job["avgpcon"] < 300:
                values["node_watts", month].append(job["avgpcon"])
    estimates = approx_monthly_quantiles(spark, archive_dir).collect()
    assert len(estimates) == 3 * len(values)
    for row in estimates:
        exact = np.array(values[row.measure, row.ym])
        assert row.value_count == len(exact) and row.estimate in exact
        assert (
            100 * np.mean(exact < row.estimate) - 0.5
            <= row.level
            <= 100 * np.mean(exact <= row.estimate) + 0.5
        )
