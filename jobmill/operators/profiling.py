"""Profile a dump or release: column statistics and distinct identifier counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmill.functions.identifiers import job_text, quoted, text_literal
from jobmill.functions.numbers import is_finite
from jobmill.operators.relational import aggregate, with_overall_rows, sum_by_month
from jobmill.schema import IDENTIFIERS, JUNK_COLUMNS


def _profile_columns(df: DataFrame, agg_exprs: Sequence[str]) -> DataFrame:
    """Evaluate each column's list of aliased aggregates in a single scan, returning one row per column."""
    structs = ", ".join(f"struct({expr})" for expr in agg_exprs)
    return aggregate(df, [], columns=f"array({structs})").selectExpr("inline(columns)")


def build_data_dictionary(release: DataFrame) -> DataFrame:
    """Return each column's position, data type and anonymized flag, with its row, null and non-finite counts."""
    agg_exprs = [
        f"""{text_literal(name)} AS column_name,
            {position} AS column_no,
            {text_literal(data_type)} AS data_type,
            {name in IDENTIFIERS} AS anonymized,
            count(*) AS row_count,
            count(*) - count({quoted(name)}) AS null_count,
            {f"count_if(NOT {is_finite(quoted(name))})" if data_type == "double" else "0L"} AS non_finite_count"""
        for position, (name, data_type) in enumerate(release.dtypes, start=1)
    ]
    return _profile_columns(release, agg_exprs)


def classify_columns(
    dump: DataFrame, junk_cols: Sequence[str] = JUNK_COLUMNS
) -> DataFrame:
    """Count each column's non-null values and classify it as 'junk' (in `junk_cols`), 'empty' (all null) or 'kept'."""
    count_exprs = [
        f"{text_literal(name)} AS column_name, count({quoted(name)}) AS filled"
        for name in dump.columns
    ]
    status = F.when(F.col("column_name").isin(list(junk_cols)), "junk").otherwise(
        F.expr("if(filled = 0, 'empty', 'kept')")
    )
    return _profile_columns(dump, count_exprs).withColumn("verdict", status)


def count_distinct_values(jobs: DataFrame) -> DataFrame:
    """Return exact counts of jobs, distinct identifiers and distinct encoder texts, per `ym` and overall."""
    metrics = {
        "jids": "jid",
        "users": "usr",
        "job_names": "jnam",
        "environments": "jobenv_req",
        "texts": job_text(),
    }
    values = jobs.selectExpr(
        "ym", *(f"{expr} AS {name}" for name, expr in metrics.items())
    )
    values = values.unpivot("ym", list(metrics), "counted", "value").filter(
        "value IS NOT NULL"
    )
    value_counts = aggregate(
        with_overall_rows(values), ["ym", "counted", "value"], jobs="count(*)"
    )
    # Every job has a non-null text, so the counts of the 'texts' rows sum to the job count.
    partial_counts = value_counts.selectExpr(
        "ym",
        "if(counted = 'texts', jobs, 0) AS jobs",
        *(f"int(counted = '{name}') AS {name}" for name in metrics),
    )
    return sum_by_month(partial_counts)
