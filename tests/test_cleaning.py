"""Tests for cleaning, rejection reasons and derived features. All invalid values are synthetic."""

import math

from jobmill.operators.cleaning import clean, count_errors_by_month, get_rejected_rows
from jobmill.operators.features import with_features
from jobmill.plans.intake import drop_unused_columns, quarantine_invalid_rows
from jobmill.sources.dumps import conform_schema
from tests.comparison import assert_same_rows, collect_rows, collect_values
from tests.samples import make_raw_jobs

FAULTS = [
    ("adt", None, "missing"),
    ("sdt", "", "missing"),
    ("edt", "1970-01-01 09:00:00", "epoch"),
    ("perf1", "n/a", "not_a_number"),
    ("perf2", "1 2", "not_a_number"),
    ("econ", "", "missing"),
    ("cnumr", " 48", "not_a_number"),
    ("ec", "nan", "not_an_integer"),
    ("msza", "18446744073709551615", "not_an_integer"),
]


def test_invalid_rows_are_rejected_with_reason(spark):
    invalid_rows = [{"jid": column, column: value} for column, value, _ in FAULTS]
    jobs = spark.createDataFrame(make_raw_jobs({"jid": "fine"}, *invalid_rows))
    assert collect_values(clean(jobs), "jid") == ["fine"]
    assert collect_rows(
        get_rejected_rows(jobs), "column_name", "raw_value", "reason"
    ) == sorted(FAULTS)


def test_clean_keeps_valid_edge_cases(spark):
    edge_case = {
        "jid": None,
        "usr": "",
        "adt": "-",
        "ec": "-3.9",
        "pri": "1e1",
        "econ": "-inf",
        "uctmut": "12d",
    }
    jobs = clean(spark.createDataFrame(make_raw_jobs(edge_case, edge_case)))
    assert (
        collect_rows(jobs, *edge_case) == [(None, "", "-", -3, 10, -math.inf, None)] * 2
    )


def test_numeric_and_string_columns_are_validated_consistently(spark):
    exit_codes = [0.0, 2.7, math.nan, math.inf, None]
    string_table = make_raw_jobs(
        *({"ec": None if code is None else str(code)} for code in exit_codes)
    )
    typed_table = string_table.drop_columns("ec").append_column("ec", [exit_codes])
    valid_df = clean(conform_schema(spark.createDataFrame(typed_table)))
    assert collect_values(valid_df, "ec") == [0, 2]
    assert_same_rows(valid_df, clean(spark.createDataFrame(string_table)))


def test_row_with_multiple_errors_is_counted_for_each_error(spark):
    jobs = spark.createDataFrame(
        make_raw_jobs({}, {"ec": "x"}, {"ec": "x", "edt": ""}, {"adt": "1970"})
    )
    assert collect_rows(
        get_rejected_rows(jobs).filter("faults = 2"), "column_name"
    ) == [("ec",)]
    assert collect_rows(count_errors_by_month(jobs)) == [
        ("21_03", "ec", "not_a_number", 2, 1, 3),
        ("21_03", "edt", "missing", 1, 0, 3),
        ("unknown", "adt", "epoch", 1, 1, 1),
    ]


def test_quarantine_preserves_raw_columns_of_rejected_rows(spark, tmp_path):
    raw = make_raw_jobs({"jid": "a"}, {"jid": "b", "sdt": None}).append_column(
        "ermsg", [[None, "cancelled"]]
    )
    valid_df, rejected_df = quarantine_invalid_rows(
        spark.createDataFrame(raw), str(tmp_path / "kept"), str(tmp_path / "rejected")
    )
    assert collect_rows(valid_df, "jid", "elp") == [("a", 600.0)]
    assert collect_rows(rejected_df, "jid", "elp", "ermsg", "reason") == [
        ("b", "600", "cancelled", "missing")
    ]


def test_drop_unused_columns_treats_empty_strings_as_values(spark, tmp_path):
    raw = (
        make_raw_jobs({"qdt": ""})
        .select(["jid", "deldt", "qdt"])
        .append_column("elpl.1", [["60"]])
    )
    column_report = drop_unused_columns(
        spark.createDataFrame(raw), str(tmp_path / "dump")
    )
    assert collect_rows(column_report) == [
        ("deldt", 0, "empty"),
        ("elpl.1", 1, "junk"),
        ("jid", 1, "kept"),
        ("qdt", 1, "kept"),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "dump")), raw.select(["jid", "qdt"])
    )


def test_features_match_roofline_model_including_division_by_zero(spark):
    counters = {
        "perf2": "20",
        "perf3": "20",
        "perf4": "6",
        "perf5": "6",
        "elp": "11",
        "idle_time_ave": "1",
    }
    cases = [
        {"jid": "a", "ec": "9"},
        {"jid": "b", "perf4": "0", "perf5": "0"},
        {"jid": "c", "idle_time_ave": "11"},
    ]
    jobs = with_features(
        clean(
            spark.createDataFrame(make_raw_jobs(*(counters | case for case in cases)))
        )
    )
    assert repr(
        collect_rows(
            jobs, "jid", "flops", "mbwidth", "opint", "pclass", "exit_state", "duration"
        )
    ) == repr(
        [
            ("a", 10.0, 25.6, 10 / 25.6, "memory-bound", "failed", 11.0),
            ("b", 10.0, 0.0, math.inf, "compute-bound", "completed", 11.0),
            ("c", math.inf, math.inf, math.nan, "compute-bound", "completed", 11.0),
        ]
    )
