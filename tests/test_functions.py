"""Tests for row-level SQL expressions, using Python arithmetic and datetime as the reference."""

import math
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmill.functions.identifiers import job_text, label_number, text_literal
from jobmill.functions.numbers import (
    floor_log2,
    floor_to_multiple,
    ieee_divide,
    parse_number,
    truncate,
)
from jobmill.functions.times import epoch_seconds, month_of, format_epoch_seconds
from jobmill.functions.workload import NODE_BUCKETS, has_plausible_power, node_bucket

NAN, INF = math.nan, math.inf


def evaluate_expression(spark, expression: str, **columns: list) -> list:
    return (
        spark.createDataFrame(pa.table(columns))
        .selectExpr(f"{expression} AS result")
        .toArrow()[0]
        .to_pylist()
    )


def assert_rule_outputs(spark, rule, cases: dict) -> None:
    """Assert the expected output for each input, comparing reprs so NaN equals NaN and 0.0 differs from -0.0."""
    assert repr(
        dict(zip(cases, evaluate_expression(spark, rule("x"), x=list(cases))))
    ) == repr(cases)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_numbers_are_parsed_strictly(spark, either_mode):
    numbers = {
        "4.": 4.0,
        ".5": 0.5,
        "1E9": 1e9,
        "+1e-2": 0.01,
        "-0": -0.0,
        "1e999": INF,
        "007": 7.0,
    }
    special_values = {
        "nan": NAN,
        "-NaN": NAN,
        "INF": INF,
        "-Infinity": -INF,
        "+inf": INF,
    }
    invalid = [
        "",
        ".",
        "e5",
        "1e",
        " 48",
        "48 ",
        "48\n",
        "1,024",
        "1_000",
        "12d",
        "1f",
        "0x1p3",
        "٤٨",
        "--1",
        None,
    ]
    assert_rule_outputs(
        spark, parse_number, numbers | special_values | dict.fromkeys(invalid)
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.text("0123456789.eE+-", max_size=6), min_size=200, max_size=200)
)
def test_parsing_matches_python_on_numeric_characters(spark, texts):
    def try_parse_float(text: str) -> float | None:
        try:
            return float(text)
        except ValueError:
            return None

    assert_rule_outputs(
        spark, parse_number, {text: try_parse_float(text) for text in texts}
    )


def test_truncate_rounds_toward_zero_and_returns_null_outside_bigint_range(
    spark, either_mode
):
    in_range = {3.9: 3, -3.9: -3, -(2.0**63): -(2**63), 2.0**63 - 1024: 2**63 - 1024}
    assert_rule_outputs(
        spark, truncate, in_range | dict.fromkeys([2.0**63, -(2.0**64), INF, -INF, NAN])
    )


def test_division_follows_ieee(spark, either_mode):
    values = np.array([0.0, -0.0, 3.0, -7.0, INF, -INF, NAN])
    dividends, divisors = (grid.ravel() for grid in np.meshgrid(values, values))
    with np.errstate(all="ignore"):
        expected = dividends / divisors
    assert repr(
        evaluate_expression(spark, ieee_divide("a", "b"), a=dividends, b=divisors)
    ) == repr(expected.tolist())


def test_floor_log2_is_exact_near_powers_of_two(spark):
    powers = [2.0**exponent for exponent in range(-1070, 1024, 7)]
    values = [
        value
        for power in powers
        for value in (math.nextafter(power, 0), power, math.nextafter(power, INF))
    ]
    assert_rule_outputs(
        spark, floor_log2, {value: math.frexp(value)[1] - 1 for value in values}
    )


def test_floor_to_multiple_rounds_down_without_overflow(spark):
    values = [0, 59, 60, -1, -60, -(2**63)]
    assert evaluate_expression(spark, floor_to_multiple("x", 60), x=values) == [
        value // 60 * 60 for value in values
    ]


def test_epoch_seconds_parses_only_valid_timestamps_in_exact_format(spark, either_mode):
    valid = [
        "2021-03-14 02:30:00",
        "2024-02-29 23:59:59",
        "1969-12-31 23:59:59",
        "0001-01-01 00:00:00",
    ]
    seconds = {
        text: int(datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp())
        for text in valid
    }
    malformed = [
        "2021-03-01T10:00:00",
        "2021-03-01 10:00:00+09",
        "2021-03-01",
        "2021-3-1 10:00:00",
        "-",
        "",
        None,
    ]
    out_of_range = [
        "2023-02-30 10:00:00",
        "2021-03-01 24:00:00",
        "2016-12-31 23:59:60",
        "0000-01-01 00:00:00",
    ]
    assert_rule_outputs(
        spark, epoch_seconds, seconds | dict.fromkeys(malformed + out_of_range)
    )
    assert (
        evaluate_expression(spark, format_epoch_seconds("x"), x=list(seconds.values()))
        == valid
    )


def test_month_is_extracted_by_substring(spark):
    assert_rule_outputs(
        spark,
        month_of,
        {
            "2021-03-01 10:00:00": "21_03",
            "01-02-2021": "_02-2",
            "20210301": "21030",
            "-": "",
        },
    )


def test_job_text_skips_only_null_and_empty_parts(spark):
    parts = {
        "usr": ["ann", None, "", " a,b"],
        "jnam": ["solve", "solve", None, ""],
        "jobenv_req": ["x", "", None, "x"],
    }
    assert evaluate_expression(spark, job_text(), **parts) == [
        "ann,solve,x",
        "solve",
        "",
        " a,b,x",
    ]


def test_label_number(spark, either_mode):
    assert_rule_outputs(
        spark,
        label_number,
        {"usr_17": 17, "jobenv_req_0": 0, f"usr_{2**63}": None, "usr_9f3a": None},
    )


def test_text_literal_preserves_quotes_and_backslashes(spark):
    text = 'it\'s a \\n, not a "break"'
    assert evaluate_expression(spark, text_literal(text), x=[0]) == [text]


def test_node_buckets_include_lower_bound_only(spark):
    buckets = evaluate_expression(
        spark, node_bucket(), nnuma=[-1, 0, 9, 10, 199_999, 200_000]
    )
    assert buckets == [
        None,
        NODE_BUCKETS[0],
        NODE_BUCKETS[0],
        NODE_BUCKETS[1],
        NODE_BUCKETS[5],
        None,
    ]


def test_plausible_power_excludes_both_bounds(spark, either_mode):
    mean_watts = [200.0, 20.0, 600.0, NAN, None, 200.0]
    nodes = [2, 2, 2, 2, 2, 0]
    readings = {
        "minpcon": [21.0] * 6,
        "avgpcon": mean_watts,
        "maxpcon": [599.0] * 6,
        "nnuma": nodes,
    }
    assert evaluate_expression(spark, has_plausible_power(), **readings) == [
        True,
        False,
        False,
        False,
        False,
        False,
    ]
