"""Reconcile two releases of the same jobs and report their differences."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from jobmill.functions.identifiers import hash_vector, quoted, text_literal
from jobmill.operators.relational import aggregate, lookup_join, with_columns
from jobmill.storage.workspace import Workspace

_JOB_KEYS = ("jid", "adt")
_COUNT_EXPRS = {
    "monthly_rows": "sum(_monthly)",
    "single_rows": "sum(_single)",
    "matched_rows": "sum(least(_monthly, _single))",
}


@dataclass(frozen=True)
class ParityTotals:
    """Counts of exactly matching row pairs and of unmatched rows per release, plus the columns unique to each."""

    matched_rows: int
    unmatched_monthly_rows: int
    unmatched_single_rows: int
    only_monthly_columns: list[str]
    only_single_columns: list[str]


def compare_releases(
    monthly: DataFrame, single: DataFrame, workspace: Workspace
) -> tuple[DataFrame, ParityTotals]:
    """Compare two releases on their common columns and return one row per mismatched (`jid`, `adt`), plus totals.

    Each row has `monthly_rows`, `single_rows`, `matched_rows` and `changed_columns`, which lists the columns whose
    value sets differ and is empty if either release lacks the job. Null equals null and NaN equals NaN. Rows are
    grouped by content and counted rather than paired by a join.
    """
    common_cols = [name for name in single.columns if name in monthly.columns]
    vector_cols = {
        name for name, data_type in single.dtypes if data_type.startswith("array")
    }
    exprs = [
        (
            f"{hash_vector(quoted(name))} AS {quoted(name)}"
            if name in vector_cols
            else quoted(name)
        )
        for name in common_cols
    ]
    combined = monthly.selectExpr(*exprs, "true AS _is_monthly").union(
        single.selectExpr(*exprs, "false")
    )
    source_counts = {
        "_monthly": "count_if(_is_monthly)",
        "_single": "count_if(NOT _is_monthly)",
    }
    row_counts = workspace.stage(
        aggregate(combined, list(map(quoted, common_cols)), **source_counts)
    )

    mismatches = aggregate(row_counts, _JOB_KEYS, **_COUNT_EXPRS)
    mismatches = workspace.stage(
        mismatches.filter("matched_rows < greatest(monthly_rows, single_rows)")
    )
    in_both_releases = lookup_join(
        row_counts,
        mismatches.filter("least(monthly_rows, single_rows) > 0"),
        _JOB_KEYS,
        "left_semi",
    )
    string_casts = ", ".join(f"string({quoted(name)})" for name in common_cols)
    unpivoted = in_both_releases.selectExpr(
        *_JOB_KEYS,
        *source_counts,
        f"posexplode(array({string_casts})) AS (place, value)",
    )
    unpivoted = aggregate(
        unpivoted,
        [*_JOB_KEYS, "place", "value"],
        one_sided="least(sum(_monthly), sum(_single)) = 0",
    )
    names_expr = f"transform(sort_array(collect_set(place)), n -> array({', '.join(map(text_literal, common_cols))})[n])"
    column_diffs = aggregate(
        unpivoted.filter("one_sided"),
        _JOB_KEYS,
        changed_columns=f"array_join({names_expr}, ',')",
    )

    monthly_rows, single_rows, matched_rows = (
        aggregate(row_counts, [], **_COUNT_EXPRS).fillna(0).first()
    )
    extra_cols = (
        [name for name in df.columns if name not in common_cols]
        for df in (monthly, single)
    )
    totals = ParityTotals(
        matched_rows,
        monthly_rows - matched_rows,
        single_rows - matched_rows,
        *extra_cols,
    )
    return (
        with_columns(
            lookup_join(mismatches, column_diffs, _JOB_KEYS),
            changed_columns="coalesce(changed_columns, '')",
        ),
        totals,
    )
