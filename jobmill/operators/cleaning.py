"""Filter out unfinished and malformed jobs, cast numeric columns, and report why rows were rejected.

All operators take conformed jobs (see `sources.dumps`), whose numeric columns may be strings or already typed, and pass
other columns through. `clean` and `get_rejected_rows` need no shuffle and also support streaming DataFrames.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from jobmill.functions.identifiers import quoted
from jobmill.functions.numbers import (
    is_number,
    is_full_match,
    cast_to_double,
    parse_number,
    truncate,
)
from jobmill.functions.times import is_placeholder, month_of
from jobmill.operators.relational import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
)
from jobmill.schema import COLUMN_ROLES, ColumnRole, get_columns_by_role

HAS_JOB_ID = "coalesce(jid, '') <> ''"

# Fast-path patterns that cover nearly all values. Matches need no further validation.
_PLAIN_FLOAT = r"\d+(?:\.\d+(?:[eE]\+?\d+)?)?"
_PLAIN_INTEGER = r"\d{1,18}"


def is_usable(jobs: DataFrame) -> str:
    """Return a SQL predicate for the rows of `jobs` that `clean` keeps. It never evaluates to null."""
    is_string = {name: data_type == "string" for name, data_type in jobs.dtypes}
    float_cols = get_columns_by_role(ColumnRole.FLOAT)
    int_cols = get_columns_by_role(ColumnRole.INTEGER)
    conditions = [
        *(
            f"{name} <> '' AND NOT {is_placeholder(name)}"
            for name in get_columns_by_role(ColumnRole.TIME)
        ),
        *(f"{name} IS NOT NULL" for name in float_cols if not is_string[name]),
        *(
            f"{truncate(f'double({name})')} IS NOT NULL"
            for name in int_cols
            if not is_string[name]
        ),
        _all_columns_valid(
            [name for name in float_cols if is_string[name]], _PLAIN_FLOAT, is_number
        ),
        _all_columns_valid(
            [name for name in int_cols if is_string[name]], _PLAIN_INTEGER, _is_integer
        ),
    ]
    return f"coalesce({' AND '.join(conditions)}, false)"


def _is_integer(text: str) -> str:
    return f"{truncate(parse_number(text))} IS NOT NULL"


def _all_columns_valid(
    columns: Sequence[str], fast_pattern: str, predicate: Callable[[str], str]
) -> str:
    """Return SQL that tries one regex on the concatenated columns, then falls back to validating each column."""
    if not columns:
        return "true"
    concat_expr = "concat(" + ", ".join(f"{name}, ' '" for name in columns) + ")"
    all_match = is_full_match(concat_expr, f"(?:{fast_pattern} ){{{len(columns)}}}")
    return f"({all_match} OR forall(array({', '.join(columns)}), reading -> {predicate('reading')}))"


def clean(jobs: DataFrame) -> DataFrame:
    """Keep jobs that ran and whose required metrics are all numeric, and cast the numeric columns.

    Timestamps remain strings and identifiers are unchanged. Integers are cast via double: '48.0' is 48 and '3.9' is 3.
    """
    cast_exprs = (
        f"{_cast_column(name, data_type)} AS {quoted(name)}"
        for name, data_type in jobs.dtypes
    )
    return jobs.filter(is_usable(jobs)).selectExpr(*cast_exprs)


def _cast_column(name: str, data_type: str) -> str:
    match COLUMN_ROLES.get(name):
        case ColumnRole.INTEGER:
            return f"try_cast(try_cast({name} AS double) AS bigint)"
        case ColumnRole.FLOAT | ColumnRole.OPTIONAL_FLOAT if data_type != "string":
            return f"double({name})"
        case ColumnRole.FLOAT:
            return cast_to_double(name)
        case ColumnRole.OPTIONAL_FLOAT:
            return parse_number(name)
    return quoted(name)


def _validation_errors_expr() -> str:
    """Return SQL for a row's validation errors: an array of (column_name, reason, raw_value) in dump column order."""
    required_cols = get_columns_by_role(
        ColumnRole.TIME, ColumnRole.INTEGER, ColumnRole.FLOAT
    )
    cells = ", ".join(
        f"struct('{name}' AS name, '{COLUMN_ROLES[name]}' AS role, string({name}) AS text)"
        for name in required_cols
    )
    reason_expr = f"""CASE
        WHEN coalesce(cell.text, '') = '' THEN 'missing'
        WHEN cell.role = '{ColumnRole.TIME}' THEN if({is_placeholder("cell.text")}, 'epoch', NULL)
        WHEN NOT {is_number("cell.text")} THEN 'not_a_number'
        WHEN cell.role = '{ColumnRole.INTEGER}' AND NOT ({_is_integer("cell.text")}) THEN 'not_an_integer' END"""
    result_expr = f"struct(cell.name AS column_name, {reason_expr} AS reason, cell.text AS raw_value)"
    return f"filter(transform(array({cells}), cell -> {result_expr}), verdict -> verdict.reason IS NOT NULL)"


def get_rejected_rows(jobs: DataFrame) -> DataFrame:
    """Return exactly the rows `clean` drops, unchanged, with their first error and their error count (`faults`)."""
    rejected = with_columns_no_pushdown(
        jobs.filter(f"NOT {is_usable(jobs)}"), _faults=_validation_errors_expr()
    )
    first_error = {
        name: f"_faults[0].{name}" for name in ("column_name", "reason", "raw_value")
    }
    return with_columns(rejected, **first_error, faults="size(_faults)").drop("_faults")


def count_errors_by_month(jobs: DataFrame) -> DataFrame:
    """Count, per month, column and reason, rows with that error, rows with only that error, and the month's rows."""
    month_expr = (
        f"if(adt <> '' AND NOT {is_placeholder('adt')}, {month_of('adt')}, 'unknown')"
    )
    validated = jobs.selectExpr(
        f"{month_expr} AS ym",
        f"if({is_usable(jobs)}, NULL, {_validation_errors_expr()}) AS faults",
    )
    exploded = validated.selectExpr(
        "ym",
        "array_size(faults) AS in_row",
        "posexplode_outer(faults) AS (place, fault)",
    )
    counts = aggregate(
        exploded,
        ["ym", "fault.column_name", "fault.reason"],
        faulty_rows="count(*)",
        sole_fault_rows="count_if(in_row = 1)",
        month_rows="count_if(coalesce(place, 0) = 0)",
    )
    return with_columns(
        counts, month_rows="sum(month_rows) OVER (PARTITION BY ym)"
    ).filter("reason IS NOT NULL")
