"""Reconcile incremental exports and separate runs with previously stored data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmill.functions.workload import has_plausible_power
from jobmill.operators.cleaning import HAS_JOB_ID
from jobmill.operators.relational import aggregate, with_columns

OUTCOME_KEYS = ("ym", "exit_state", "pclass")


def union_by_name(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union tables with matching columns and types, in any order, recording each row's table in `source_column`.

    A table that already has that column keeps its values.
    """
    tables = {
        name: (
            table
            if source_column in table.columns
            else table.select(F.lit(name).alias(source_column), "*")
        )
        for name, table in tables.items()
    }
    (first_name, first_table), *other_tables = tables.items()
    for name, table in other_tables:
        mismatched_columns = {
            column for column, _ in set(table.dtypes) ^ set(first_table.dtypes)
        }
        if mismatched_columns:
            raise ValueError(
                f"{name} and {first_name} differ in the columns {', '.join(sorted(mismatched_columns))}"
            )
    return reduce(DataFrame.unionByName, tables.values())


def get_latest_records(records: DataFrame) -> DataFrame:
    """Deduplicate by job ID, keeping the record with the highest `rec_no`. Null and empty IDs are dropped.

    Spark also applies the limit of one row per ID before the shuffle, so frequently updated jobs do not cause skew.
    """
    ranked = with_columns(
        records.filter(HAS_JOB_ID),
        _age="row_number() OVER (PARTITION BY jid ORDER BY rec_no DESC)",
    )
    return ranked.filter("_age = 1").drop("_age")


def filter_unapplied_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop changes whose job is already stored with the same or a higher `rec_no`."""
    stored_versions = stored.filter("rec_no IS NOT NULL").selectExpr(
        "jid AS stored_jid", "rec_no AS stored_rec_no"
    )
    return changes.join(
        stored_versions,
        F.expr("jid = stored_jid AND rec_no <= stored_rec_no"),
        "left_anti",
    )


def count_outcomes(jobs: DataFrame, output_column: str) -> DataFrame:
    """Count jobs with plausible power readings by month, exit state and performance class, as `output_column`."""
    return aggregate(
        jobs.filter(has_plausible_power()), OUTCOME_KEYS, **{output_column: "count(*)"}
    )


def update_outcome_counts(
    previous_counts: DataFrame, stored: DataFrame, changes: DataFrame
) -> DataFrame:
    """Derive post-upsert counts from `jobs_before` by subtracting the replaced stored rows and adding `changes`."""
    replaced = stored.join(changes.select("jid"), "jid", "left_semi")
    partial_counts = [
        previous_counts,
        count_outcomes(replaced, "jobs_removed"),
        count_outcomes(changes, "jobs_added"),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        partial_counts,
    )
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("jobs_before", "jobs_removed", "jobs_added")
    }
    updated_counts = aggregate(combined, OUTCOME_KEYS, **sum_exprs)
    updated_counts = with_columns(
        updated_counts, jobs_after="jobs_before - jobs_removed + jobs_added"
    )
    return updated_counts.filter("jobs_before > 0 OR jobs_after > 0")


def compare_users_across_runs(
    combined: DataFrame, first_run: str, second_run: str
) -> DataFrame:
    """Compare two unioned runs by user, counting jobs per `run`, distinct job IDs and job IDs present in both."""
    job_id_counts = aggregate(
        combined.filter("usr IS NOT NULL"),
        ["usr", "jid"],
        in_first=f"count_if(run = '{first_run}')",
        in_second=f"count_if(run = '{second_run}')",
        first_adt="min(adt)",
        last_adt="max(adt)",
    )
    return aggregate(
        job_id_counts,
        ["usr"],
        **{
            f"{first_run}_jobs": "sum(in_first)",
            f"{second_run}_jobs": "sum(in_second)",
        },
        jids="count(jid)",
        shared_jids="count(jid) FILTER (WHERE in_first > 0 AND in_second > 0)",
        first_adt="min(first_adt)",
        last_adt="max(last_adt)",
    )
