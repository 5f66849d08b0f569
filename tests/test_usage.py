"""Edge case tests for machine load, submission bursts, job history and queue wait times."""

import math
import random
from datetime import date, datetime, timedelta

import pytest

from jobmill.operators import timeline, usage
from jobmill.operators.distributions import with_arrival_month
from tests.comparison import collect_rows
from tests.samples import make_released_jobs

HOUR, DAY = 3600, 86_400


def at(seconds: int) -> str:
    return str(datetime(2021, 3, 1) + timedelta(seconds=seconds))


def run(start: int, end: int, **overrides) -> dict:
    return {"sdt": at(start), "edt": at(end)} | overrides


def release(spark, *jobs: dict):
    return spark.createDataFrame(make_released_jobs(*jobs))


INVALID_RUNS = [
    run(5, 5),
    run(9, 5),
    run(0, 31 * DAY + 1),
    run(0, 9, nnuma=0),
    run(0, 9, edt="2021-03-01T01:00:00"),
]


def test_hourly_load_prorates_runs_across_overlapping_hours(spark):
    jobs_df = release(
        spark,
        run(1800, 3 * HOUR, nnuma=4),
        run(HOUR + 900, HOUR + 1800, avgpcon=math.nan),
        *INVALID_RUNS,
    )
    assert collect_rows(timeline.compute_hourly_load(jobs_df)) == [
        (at(0), 1, 2.0, 50.0),
        (at(HOUR), 2, 4.25, 100.0),
        (at(2 * HOUR), 1, 4.0, 100.0),
    ]


def test_daily_peak_carries_over_midnight_and_adjacent_runs_do_not_overlap(spark):
    jobs_df = release(
        spark,
        run(10, 20, nnuma=5),
        run(20, 30, nnuma=5),
        run(DAY - 1, 3 * DAY, nnuma=2),
        *INVALID_RUNS,
    )
    assert collect_rows(timeline.compute_daily_peaks(jobs_df)) == [
        (date(2021, 3, 1), 5, at(10), 1),
        (date(2021, 3, 2), 2, at(DAY), 1),
        (date(2021, 3, 3), 2, at(2 * DAY), 1),
    ]


def test_burst_ends_only_when_gap_exceeds_threshold(spark):
    arrivals = [
        {"adt": at(second), "jnam": f"jnam_{second % 2}"}
        for second in (1, 1, 1801, 3600, 5401)
    ]
    jobs_df = release(
        spark,
        *arrivals,
        {"adt": "-"},
        {"adt": at(4000), "usr": "usr_1", "exit_state": "failed"},
    )
    assert collect_rows(timeline.find_submission_bursts(jobs_df)) == [
        ("usr_0", at(1), at(3600), 4, 2, 0),
        ("usr_0", at(5401), at(5401), 1, 1, 0),
        ("usr_1", at(4000), at(4000), 1, 1, 1),
    ]


def test_previous_run_features_match_brute_force(spark):
    rng = random.Random(5)
    jobs = []
    for _ in range(200):
        arrival = rng.randrange(60) * DAY
        jobs.append(
            {
                "adt": at(arrival),
                "edt": at(arrival + rng.choice([-1, 0, DAY - 1, DAY, 9 * DAY])),
                "jnam": rng.choice(["jnam_0", "jnam_0", "jnam_1"]),
                "exit_state": rng.choice(["completed", "failed"]),
            }
        )
    expected_rows = []
    for row_id, job in enumerate(jobs):
        previous_runs = [
            (other["edt"], other_id, other["exit_state"])
            for other_id, other in enumerate(jobs)
            if other["jnam"] == job["jnam"]
            and other["adt"] <= other["edt"] < job["adt"]
        ]
        failure_count = sum(state == "failed" for _, _, state in previous_runs)
        expected_rows.append(
            (
                row_id,
                len(previous_runs),
                failure_count,
                *max(previous_runs, default=(None,) * 3)[1:],
            )
        )
    actual_df = timeline.compute_previous_run_features(
        release(spark, *jobs, {"adt": "2021-02-30 00:00:00"})
    )
    assert collect_rows(actual_df.drop("prev_duration")) == [
        *expected_rows,
        (200, 0, 0, None, None),
    ]


@pytest.mark.parametrize("unit", [1, 100, HOUR])
def test_wait_percentiles_are_not_interpolated(spark, unit):
    waits = [unit * wait for wait in (0, 0, 0, 0, 10, 20, 20, 30, 40, 1000, -1)]
    jobs_df = with_arrival_month(
        release(spark, *({"adt": at(1), "sdt": at(1 + wait)} for wait in waits))
    )
    assert collect_rows(usage.compute_queue_wait_stats(jobs_df)) == [
        ("21_03", "[1, 10)", 10, 112 * unit, 10 * unit, 40 * unit, 1000 * unit)
    ]


def test_user_profile_ignores_non_finite_durations_and_breaks_ties_in_byte_order(spark):
    jobs_df = release(
        spark,
        {"jnam": "jnam_9", "duration": 1800.0, "nnuma": 4},
        {"jnam": "jnam_10", "duration": math.inf},
    )
    assert collect_rows(
        usage.build_user_profiles(jobs_df),
        "top_jnam",
        "node_hours",
        "failed_node_hours",
    ) == [("jnam_10", 2.0, 0.0)]
