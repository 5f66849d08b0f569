"""Boundary-case tests for the built-in queries, using small inputs and hand-computed expected results."""

import math

import pyarrow as pa
import pytest

from jobmill.queries import (
    intake,
    prediction,
    publishing,
    reports,
    updates,
    usage,
    vectors,
)
from tests.comparison import collect_rows
from tests.samples import (
    make_export_records,
    make_padded_vector,
    make_raw_jobs,
    make_released_jobs,
    write_parquet,
)

MARCH = "2021-03-01 10:00:00"
APRIL = "2021-04-01 10:00:00"
JUNE = {"file_name": "23_06.parquet"}
JULY = {"file_name": "23_07.parquet"}

# For a 600-second job, these counters yield one operation and one byte per second.
READINGS = {
    "perf2": 600.0,
    "perf3": 0.0,
    "perf4": 600 * 12 / 256,
    "perf5": 0.0,
    "idle_time_ave": 0.0,
}
READINGS |= {"elpl": 6000.0, "econ": 10.0, "freq_req": 2000, "freq_alloc": 2000}
READINGS |= {"embedding": make_padded_vector(), "embedding_anon": make_padded_vector()}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on archived jobs (given as field overrides) and any other input tables."""

    def run_query(query, *job_overrides: dict, **tables: pa.Table) -> list[tuple]:
        if job_overrides:
            tables["job_archive"] = make_released_jobs(
                *(READINGS | job for job in job_overrides)
            )
        for name, table in tables.items():
            write_parquet(tmp_path / f"{name}.parquet", table)
        return collect_rows(query(spark, str(tmp_path)))

    return run_query


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in rows]


def test_release_audit(run):
    jobs = [
        {"sdt": MARCH, "edt": MARCH},
        {"adt": "2021-02-30 10:00:00", "edt": "2020-01-01 00:00:00"},
        {"edt": "2021-03-01 10:04:59"},
        {"ec": -1},
        {"perf2": 600 * 3.3},
        {"idle_time_ave": 600.0},
        {"usr": "usr_1"},
        {"usr": "usr_1", "embedding": make_padded_vector(0, 1), "jid": "jid_2"},
    ]
    assert run(
        reports.release_audit,
        *({"jid": f"jid_{i}"} | job for i, job in enumerate(jobs)),
    ) == [
        ("exit_state", 1, 3),
        ("invalid_time", 1, 1),
        ("non_finite_opint", 1, 5),
        ("pclass", 2, 4),
        ("repeated_jid", 2, 2),
        ("time_order", 1, 2),
        ("vector_varies", 2, 6),
    ]


def test_energy_by_frequency(run):
    included = [
        {"duration": 1800.0},
        {"duration": 3600.0, "nnuma": 2, "econ": 40.0},
        {"freq_alloc": 2200},
    ]
    negative_job = {"nnuma": -1, "minpcon": -50.0, "avgpcon": -50.0, "maxpcon": -50.0}
    excluded = [
        {"minpcon": 10.0},
        {"maxpcon": 300.0},
        {"duration": 0.0},
        {"econ": math.inf},
        negative_job,
    ]
    assert run(usage.energy_by_frequency, *included, *excluded) == approx_rows(
        [
            ("memory-bound", 2000, 2000, 2, 2.5, 50, 75, 20),
            ("memory-bound", 2000, 2200, 1, 1 / 6, 10, 100, 60),
        ]
    )


def test_time_limit_use(run):
    durations = [0.0, 599.0, 600.0, 6000.0, 60_000.0, -1.0, math.nan]
    jobs = [
        {"duration": seconds, "usr": f"usr_{int(seconds > 6000)}"}
        for seconds in durations
    ]
    assert run(
        usage.time_limit_use, *jobs, {"elpl": 0.0}, {"elpl": math.inf}
    ) == approx_rows(
        [
            ("completed", 0, 2, 1, 11_401 / 120),
            ("completed", 1, 1, 1, 90),
            ("completed", 10, 2, 2, 450),
        ]
    )


def test_roofline_grid(run):
    included = [
        {"perf2": 4800.0, "pclass": "compute-bound"},
        {"perf2": 9599.0, "usr": "usr_1"},
    ]
    included.append({"perf2": 599.0, "nnuma": 4})
    excluded = [{"perf2": 0.0}, {"perf4": 0.0}, {"nnuma": 0}, {"idle_time_ave": 700.0}]
    assert run(usage.roofline_grid, *included, *excluded) == [
        (-1, -3, 1, 0, 1),
        (3, 3, 2, 1, 2),
    ]


def test_power_filter_losses(run):
    jobs = [{"nnuma": 0, "avgpcon": math.nan}, {"maxpcon": math.inf, "minpcon": 0.0}]
    jobs += [{"minpcon": 10.0, "maxpcon": 300.0}]
    jobs += [
        {"maxpcon": 300.0, "exit_state": "failed"},
        {"minpcon": 10.01, "adt": APRIL},
    ]
    assert run(reports.power_filter_losses, *jobs) == [
        ("21_03", "no_nodes", 1, 0, 0.25),
        ("21_03", "not_finite", 1, 0, 0.25),
        ("21_03", "too_high", 1, 1, 0.25),
        ("21_03", "too_low", 1, 0, 0.25),
        ("21_04", "plausible", 1, 0, 1.0),
    ]


def test_power_distribution(run):
    boundary_job = {"nnuma": 2, "minpcon": 20.5, "avgpcon": 201.9, "maxpcon": 599.9}
    actual = run(
        reports.power_distribution,
        boundary_job,
        boundary_job | {"adt": APRIL},
        boundary_job | {"minpcon": 20.0},
    )
    watts = [("avgpcon", 100), ("maxpcon", 299), ("minpcon", 10)]
    months = [("21_03", 1), ("21_04", 1), ("all", 2)]
    assert actual == [
        (series, month, watt, job_count)
        for series, watt in watts
        for month, job_count in months
    ]


def test_monthly_files_report_counts_short_jobs(run):
    jobs = [{"duration": seconds} for seconds in (3599.9, math.nan, -1.0)]
    jobs += [{"duration": 3600.0, "ec": 2}, {"nnuma": 0}]
    assert run(reports.monthly_files_report, *jobs) == [
        (month, 5, 4, 2, 3, 1, 0, 4) for month in ("21/03", "all")
    ]


def test_holdout_target_drift(run):
    jobs = [
        {"avgpcon": 109.9, "duration": 3599.0},
        {"avgpcon": -1.0, "duration": -59.0},
        JUNE | {"duration": 3600.0},
    ]
    assert run(prediction.holdout_target_drift, *jobs, JUNE | {"nnuma": 0}) == [
        ("exit_state", "completed", 2, 1, 1, 1, 0),
        ("minutes", "0", 2, 0, 1, 0, 1),
        ("minutes", "60", 0, 1, 0, 1, 1),
        ("pclass", "memory-bound", 2, 1, 1, 1, 0),
        ("watts", "-10", 1, 0, 0.5, 0, 0.5),
        ("watts", "100", 1, 1, 0.5, 1, 0.5),
    ]


def test_holdout_unseen_values(run):
    train = [{}, {"usr": "usr_1", "jnam": "jnam_1"}, {"usr": "usr_2", "nnuma": 0}]
    unseen_user = {"usr": "usr_2", "jid": "jid_9"}
    test = [
        JUNE,
        JUNE | {"jnam": "jnam_1"},
        JUNE | unseen_user,
        JULY | unseen_user | {"jnam": "jnam_2"},
    ]
    assert run(prediction.holdout_unseen_values, *train, *test) == [
        ("23_06", 3, 1, 0, 2, 2),
        ("23_07", 1, 1, 1, 1, 0),
    ]


def test_monthly_retraining_backtest(run):
    failed = {"exit_state": "failed", "avgpcon": 130.0}
    assert run(
        prediction.monthly_retraining_backtest,
        {},
        JUNE | failed,
        JUNE | failed,
        JULY | failed,
    ) == [
        ("23_06", 1, 2, 0, 1, 30, 0),
        ("23_07", 3, 1, 1, 1, 0, 0),
    ]


def test_majority_class_picks_first_on_tie_and_falls_back_to_global_majority(run):
    failed = {"exit_state": "failed"}
    jobs = [
        {},
        failed,
        failed | {"usr": "usr_1"},
        JUNE,
        JUNE | failed | {"usr": "usr_2"},
    ]
    assert ("exit_state", "accuracy", 1, 1, 1, 2) in run(
        prediction.class_metrics, *jobs
    )


def test_regression_errors_for_mean_baselines(run):
    jobs = [
        {"duration": 120.0},
        {"usr": "usr_1"},
        JUNE | {"duration": 0.0},
        JUNE | {"usr": "usr_2", "duration": 240.0},
    ]
    assert run(prediction.regression_errors, *jobs)[:2] == [
        ("minutes", "overall_mean", 2, 4, 20, 0.5, -4),
        ("minutes", "user_mean", 2, 2, 4, 0.5, 0),
    ]


def test_baseline_class_reports(run):
    failed = {"exit_state": "failed", "embedding": make_padded_vector(1)}
    actual = run(
        prediction.baseline_class_reports, *[{}] * 3, *[failed] * 3, JUNE, JUNE | failed
    )
    assert [row for row in actual if row[2] in ("completed", "failed")] == approx_rows(
        [
            ("int_anon", "ec", "completed", 0.5, 1, 2 / 3, 1),
            ("int_anon", "ec", "failed", 0, 0, 0, 1),
            ("sb", "ec", "completed", 1, 1, 1, 1),
            ("sb", "ec", "failed", 1, 1, 1, 1),
            ("sb_anon", "ec", "completed", 0.5, 1, 2 / 3, 1),
            ("sb_anon", "ec", "failed", 0, 0, 0, 1),
        ]
    )


def test_predict_new_jobs(run):
    label_map = pa.table(
        {
            "label": ["usr_0", "usr_50"],
            "feature": ["usr"] * 2,
            "clear_value": ["ann", "zoe"],
        }
    )
    records = make_export_records(
        {"rec_no": 1},
        {"rec_no": 1},
        {"rec_no": 2, "usr": "newcomer", "jid": "2", "sdt": None},
    )
    zoe_job = {"usr": "usr_50", "exit_state": "failed", "duration": 179.0}
    assert run(
        prediction.predict_new_jobs,
        *[{}] * 3,
        *[zoe_job] * 3,
        label_map=label_map,
        job_delta=records,
    ) == [
        (1, "jid_0", "completed", "memory-bound", 100, 10),
        (2, "jid_1", "failed", "memory-bound", 100, 2),
    ]


def test_run_counts(run):
    missing_ids = {
        "adt": APRIL,
        "jid": None,
        "usr": "",
        "jnam": None,
        "jobenv_req": None,
    }
    dump = make_raw_jobs(
        {},
        {},
        {"usr": "Ann"},
        {"adt": APRIL},
        missing_ids,
        {"usr": "dropped", "ec": "n/a"},
    )
    expected = [
        ("21_03", 3, 1, 2, 1, 1, 2),
        ("21_04", 2, 1, 2, 1, 1, 2),
        ("all", 5, 1, 3, 1, 1, 3),
    ]
    assert run(intake.run_counts, job_dump=dump) == expected


def test_repeated_job_ids(run):
    rerun = {"sdt": APRIL, "edt": APRIL, "ec": "1"}
    other_jobs = [{"jid": jid} for jid in (None, None, "", "", "1 ", "2")] + [
        {"jid": "2", "sdt": None}
    ]
    actual = run(
        intake.repeated_job_ids, job_dump=make_raw_jobs({}, rerun, rerun, *other_jobs)
    )
    assert actual == [("1", 3, 2, "2021-03-01 10:05:00", APRIL, True)]


def test_encode_label_texts(run):
    entries = {
        "label": ["usr_0", "usr_1", "jobenv_req_7"],
        "feature": ["usr", "usr", "jobenv_req"],
    }
    label_map = pa.table(entries | {"clear_value": ["ann", None, "plain"]})
    actual = run(
        vectors.encode_label_texts,
        job_dump=make_raw_jobs({}, {"usr": None, "jobenv_req": "Plain"}),
        label_map=label_map,
    )
    assert actual == [
        (MARCH, "", [0, *[0.5] * 383]),
        (MARCH, "usr_0,jobenv_req_7", [18, *[0.5] * 383]),
    ]


def test_resplit_after_append(run):
    def make_job(day: int) -> dict:
        return {"adt": f"2021-03-0{day}", "rec_no": day}

    tables = {
        "job_dump": make_raw_jobs(*map(make_job, [1, 2, 3, 4, 5])),
        "job_delta": make_export_records(*map(make_job, [1, 5, 5, 5, 6])),
    }
    transitions = [
        ("none", "test", 1),
        ("none", "train", 4),
        ("test", "train", 1),
        ("train", "train", 4),
    ]
    assert run(updates.resplit_after_append, **tables) == [
        (*transition, "2021-03-04", "2021-03-05") for transition in transitions
    ]


def test_combine_runs(run):
    dump = make_raw_jobs(
        {}, {}, {"jid": None}, {"usr": None}, {"usr": "bob", "jid": "2"}
    )
    delta = make_export_records(
        {"rec_no": 1, "adt": APRIL},
        {"rec_no": 2, "jid": "2"},
        {"rec_no": 3, "jid": None},
    )
    actual = run(publishing.combine_runs, job_dump=dump, job_delta=delta)
    assert sorted(row[1:] for row in actual) == [
        (1, 0, 1, 0, MARCH, MARCH),
        (3, 3, 2, 1, MARCH, APRIL),
    ]


def test_publish_and_report(run):
    dump = make_raw_jobs(
        {"elp": "119"}, {"ec": "9", "nnuma": "5"}, {"sdt": "1970-01-01 00:00:00"}
    )
    assert run(publishing.publish_and_report, job_dump=dump) == [
        ("avgpcon", "21_03", "100", 1),
        ("duration", "21_03", "1", 1),
        ("duration", "21_03", "10", 1),
        ("duration_overall", "all", "1", 1),
        ("ec", "21_03", "0", 1),
        ("ec", "21_03", "9", 1),
        ("exit_state", "21_03", "completed", 1),
        ("jobs", "21_03", "all", 1),
        ("maxpcon", "21_03", "150", 1),
        ("minpcon", "21_03", "50", 1),
        ("nodes", "all", "[1, 10)", 1),
        ("pclass", "21_03", "memory-bound", 1),
    ]
