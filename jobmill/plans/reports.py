"""Generate workload reports and the data dictionary for a release."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators import distributions
from jobmill.operators.profiling import build_data_dictionary
from jobmill.operators.relational import with_columns
from jobmill.schema import DESCRIPTIONS, OVERALL
from jobmill.session import run_concurrently
from jobmill.sources.releases import FILE_MONTH, read_monthly_files, read_release
from jobmill.storage.files import HadoopFileSystem
from jobmill.storage.sinks import write_table
from jobmill.storage.workspace import checkpoint


def build_report_tables(counts_df: DataFrame) -> dict[str, DataFrame]:
    """Build the chart-ready workload report tables, keyed by relative path in the report folder."""
    monthly_filter = f"ym <> '{OVERALL}'"
    overall_filter = f"ym = '{OVERALL}'"
    power_df = distributions.compute_power_distribution(counts_df)
    return {
        "monthly/exit_codes": distributions.get_top_exit_codes(counts_df),
        "monthly/durations": distributions.compute_duration_histograms(
            counts_df.filter(monthly_filter)
        ),
        "monthly/power": power_df.filter(monthly_filter),
        "overall/jobs": distributions.count_jobs_by_month(counts_df),
        "overall/nodes": distributions.jobs_by_node_bucket(counts_df),
        "overall/durations": distributions.compute_duration_histograms(
            counts_df.filter(overall_filter)
        ).drop("ym"),
        "overall/exit_states": distributions.compute_stacked_class_counts(
            counts_df.filter("report = 'exit_state'")
        ),
        "overall/classes": distributions.compute_stacked_class_counts(
            counts_df.filter("report = 'pclass'")
        ),
        "overall/power": power_df.filter(overall_filter).drop("ym"),
    }


def write_report(jobs_df: DataFrame, folder: str) -> DataFrame:
    """Aggregate jobs by `ym` in a single scan, write the `counts` and report tables, and return the counts.

    Monthly tables are partitioned by month. A rerun overwrites every table.
    """
    counts_df = write_table(
        distributions.compute_workload_counts(jobs_df), f"{folder}/counts"
    )
    write_tasks = (
        partial(
            write_table,
            report_df,
            f"{folder}/{name}",
            partition_by=["ym"] if name.startswith("monthly/") else [],
        )
        for name, report_df in build_report_tables(counts_df).items()
    )
    run_concurrently(jobs_df.sparkSession, *write_tasks)
    return counts_df


def report_on_dataset(spark: SparkSession, dataset: str, folder: str) -> DataFrame:
    """Write the workload report for a published dataset, grouped by arrival month, and return its counts."""
    HadoopFileSystem(spark).require_apart(dataset, folder)
    return write_report(
        distributions.with_arrival_month(read_release(spark, dataset)), folder
    )


def report_on_monthly_files(
    spark: SparkSession, release: str, folder: str
) -> DataFrame:
    """Write the workload report for monthly files, grouped by the month in each file name, and return its `summary`."""
    HadoopFileSystem(spark).require_apart(release, folder)
    jobs_df = with_columns(read_monthly_files(spark, release), ym=FILE_MONTH)
    summary_df = distributions.summarize_by_month(jobs_df).selectExpr(
        "replace(ym, '_', '/') AS file_month", "* EXCEPT (ym)"
    )
    _, stored_summary_df = run_concurrently(
        spark,
        lambda: write_report(jobs_df, folder),
        lambda: write_table(summary_df, f"{folder}/summary"),
    )
    return stored_summary_df


def write_data_dictionary(release: DataFrame, path: str) -> DataFrame:
    """Write a release's data dictionary to a Markdown file and return it as a DataFrame."""
    dictionary_df = checkpoint(build_data_dictionary(release))
    column_profiles = sorted(
        dictionary_df.collect(), key=lambda profile: profile.column_no
    )
    table_rows = [
        ("Column", "Description", "Type", "Anonymized", "Nulls", "Not finite"),
        ("---", "---", "---", "---", "---:", "---:"),
        *(
            (
                profile.column_name,
                DESCRIPTIONS.get(profile.column_name, ""),
                f"`{profile.data_type}`",
                str(profile.anonymized).lower(),
                f"{profile.null_count:,}",
                f"{profile.non_finite_count:,}",
            )
            for profile in column_profiles
        ),
    ]
    lines = ["# Data dictionary", "", f"{column_profiles[0].row_count:,} jobs.", ""]
    lines += [f"| {' | '.join(row)} |" for row in table_rows]
    HadoopFileSystem(release.sparkSession).write_text(path, "\n".join(lines) + "\n")
    return dictionary_df
