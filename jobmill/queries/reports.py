"""Workload distributions, documentation and data quality checks for the archived release."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobmill.functions.workload import POWER_SERIES
from jobmill.operators import distributions, sketches
from jobmill.operators.audits import audit_release
from jobmill.operators.distributions import with_arrival_month
from jobmill.plans import reports
from jobmill.queries import sql_fragments as sql
from jobmill.queries.tables import read_archive, table_path
from jobmill.sources.unpack import unpack_parquet_files
from jobmill.storage.sinks import write_table
from jobmill.storage.workspace import Workspace


def _compute_workload_counts(
    spark: SparkSession, data_dir: str, chosen: Sequence[str]
) -> DataFrame:
    return distributions.compute_workload_counts(
        with_arrival_month(read_archive(spark, data_dir)), chosen
    )


def workload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's monthly and overall report tables, and return the ten underlying distributions."""
    return reports.report_on_dataset(
        spark, table_path(data_dir, "job_archive"), Workspace(spark) / "report"
    )


WORKLOAD_REPORT_SQL = sql.workload_counts_sql("job_archive")


def monthly_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archive into monthly files, report by the month in each file name, and return the summary."""
    workspace = Workspace(spark)
    release_dir = unpack_parquet_files(
        read_archive(spark, data_dir), workspace, "release"
    )
    return reports.report_on_monthly_files(spark, release_dir, workspace / "report")


MONTHLY_FILES_REPORT_SQL = f"""
    SELECT coalesce(month, 'all') AS file_month, count(*) AS jobs, count(*) FILTER (plausible) AS plausible_jobs,
        count(*) FILTER (plausible AND duration < 3600) AS short_jobs,
        count(*) FILTER (plausible AND ec = 0) AS completed,
        count(*) FILTER (plausible AND ec <> 0) AS failed,
        count(*) FILTER (plausible AND pclass = 'compute-bound') AS compute_bound,
        count(*) FILTER (plausible AND pclass = 'memory-bound') AS memory_bound
    FROM (SELECT *, replace(file_name[1:5], '_', '/') AS month, {sql.HAS_PLAUSIBLE_POWER} AS plausible FROM job_archive)
    GROUP BY ROLLUP (month)"""


def top_exit_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's nine most frequent exit codes, grouping the rest as 'Others'."""
    return distributions.get_top_exit_codes(
        _compute_workload_counts(spark, data_dir, ["ec"])
    )


TOP_EXIT_CODES_SQL = f"""
    WITH codes AS (
        SELECT *, row_number() OVER (PARTITION BY ym ORDER BY jobs DESC, ec)::INTEGER AS place
        FROM (SELECT {sql.MONTH} AS ym, ec, count(*) AS jobs FROM job_archive GROUP BY ALL))
    SELECT ym, place, ec::VARCHAR AS exit_code, jobs FROM codes WHERE place <= 9
    UNION ALL SELECT ym, 10, 'Others', sum(if(place > 9, jobs, 0))::BIGINT FROM codes GROUP BY ym"""


def duration_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs in 50 equal-width bins of duration in minutes, per month and overall.

    The overall histogram includes only jobs with plausible power readings.
    """
    return distributions.compute_duration_histograms(
        _compute_workload_counts(spark, data_dir, distributions.DURATION_REPORTS)
    )


DURATION_HISTOGRAMS_SQL = f"""
    WITH durations AS (
        SELECT {sql.MONTH} AS ym, {sql.MINUTES}::DOUBLE AS minutes FROM job_archive WHERE minutes IS NOT NULL
        UNION ALL
        SELECT 'all', {sql.MINUTES} AS minutes FROM job_archive WHERE minutes IS NOT NULL AND {sql.HAS_PLAUSIBLE_POWER}),
    ranges AS (
        SELECT ym, if(min(minutes) = max(minutes), 0.5, 0) AS pad, min(minutes) - pad AS low, max(minutes) + pad AS high
        FROM durations GROUP BY ym),
    bins AS (
        SELECT ym, bin_no::INTEGER AS bin_no, bin_no * ((high - low) / 50) + low AS low_edge,
            if(bin_no = 49, high, (bin_no + 1) * ((high - low) / 50) + low) AS high_edge
        FROM (SELECT *, unnest(range(50)) AS bin_no FROM ranges))
    SELECT *, (
        SELECT count(*) FROM durations
        WHERE durations.ym = bins.ym AND minutes >= low_edge AND (minutes < high_edge OR bin_no = 49)) AS jobs
    FROM bins"""


def jobs_by_node_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs with plausible power readings, bucketed by the order of magnitude of their node count."""
    return distributions.jobs_by_node_bucket(
        _compute_workload_counts(spark, data_dir, ["nodes"])
    )


JOBS_BY_NODE_BUCKET_SQL = f"""
    SELECT bucket_no, bucket,
        (SELECT count(*) FROM job_archive WHERE nnuma >= low AND nnuma < high AND {sql.HAS_PLAUSIBLE_POWER}) AS jobs
    FROM {sql.NODE_BUCKETS}"""


def stacked_classes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled monthly counts per exit state and performance class, with stacked-chart offsets and totals."""
    return distributions.compute_stacked_class_counts(
        _compute_workload_counts(spark, data_dir, distributions.CLASS_REPORTS)
    )


STACKED_CLASSES_BY_MONTH_SQL = f"""
    WITH classes AS (
        FROM (SELECT {sql.MONTH} AS ym, row_id, exit_state, pclass FROM job_archive WHERE {sql.HAS_PLAUSIBLE_POWER})
        UNPIVOT (category FOR dimension IN (exit_state, pclass)))
    SELECT *,
        (sum(jobs) OVER (PARTITION BY dimension, ym ORDER BY category) - jobs)::BIGINT AS stack_base,
        sum(jobs) OVER (PARTITION BY dimension, category)::BIGINT AS category_total,
        sum(jobs) OVER (PARTITION BY dimension, ym)::BIGINT AS month_total
    FROM (
        SELECT dimension, ym, category, count(row_id) AS jobs
        FROM (SELECT DISTINCT dimension, ym FROM classes)
        JOIN (SELECT DISTINCT dimension, category FROM classes) USING (dimension)
        LEFT JOIN classes USING (dimension, ym, category)
        GROUP BY ALL)"""


def power_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs in one-watt bins of minimum, mean and maximum node power, per month and overall."""
    return distributions.compute_power_distribution(
        _compute_workload_counts(spark, data_dir, POWER_SERIES)
    )


POWER_DISTRIBUTION_SQL = f"""
    SELECT series, coalesce(month, 'all') AS ym, floor(power / nnuma)::INTEGER AS watt, count(*) AS jobs
    FROM (SELECT {sql.MONTH} AS month, nnuma, minpcon, avgpcon, maxpcon FROM job_archive WHERE {sql.HAS_PLAUSIBLE_POWER})
    UNPIVOT (power FOR series IN (minpcon, avgpcon, maxpcon))
    GROUP BY series, watt, ROLLUP (month)"""


def power_filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many jobs the power plausibility filter excludes from each month's report, by reason."""
    return distributions.summarize_power_filter(
        with_arrival_month(read_archive(spark, data_dir))
    )


POWER_FILTER_LOSSES_SQL = f"""
    SELECT *, jobs / sum(jobs) OVER (PARTITION BY ym) AS month_share
    FROM (
        SELECT {sql.MONTH} AS ym,
            CASE WHEN nnuma = 0 THEN 'no_nodes'
                 WHEN NOT (isfinite(minpcon) AND isfinite(avgpcon) AND isfinite(maxpcon)) THEN 'not_finite'
                 WHEN minpcon / nnuma <= 10 OR avgpcon / nnuma <= 10 OR maxpcon / nnuma <= 10 THEN 'too_low'
                 WHEN {sql.HAS_PLAUSIBLE_POWER} THEN 'plausible'
                 ELSE 'too_high' END AS verdict,
            count(*) AS jobs, count(*) FILTER (exit_state = 'failed') AS failed_jobs
        FROM job_archive GROUP BY ALL)"""


def approx_distinct_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct job IDs, users and names from compact stored sketches, per monthly file and cumulatively."""
    sketches_df = write_table(
        sketches.build_identifier_sketches(read_archive(spark, data_dir)),
        Workspace(spark) / "sketches",
    )
    return sketches.estimate_distinct_counts(sketches_df)


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of duration and node power, per month and overall."""
    return sketches.estimate_monthly_quantiles(
        with_arrival_month(read_archive(spark, data_dir))
    )


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Markdown data dictionary for the archive, with null and non-finite counts per column."""
    return reports.write_data_dictionary(
        read_archive(spark, data_dir), Workspace(spark) / "dictionary.md"
    )


DATA_DICTIONARY_SQL = """
    SELECT column_name, column_no, data_type, column_name IN ('jid', 'usr', 'jnam', 'jobenv_req') AS anonymized,
        count(*) AS row_count, count(*) - count(cell) AS null_count,
        count(*) FILTER (data_type = 'double' AND ltrim(cell, '-') IN ('nan', 'inf')) AS non_finite_count
    FROM (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM job_archive)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
    JOIN (
        SELECT column_name, row_number() OVER ()::INTEGER AS column_no,
            CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'FLOAT[]' THEN 'array<float>' ELSE lower(column_type) END
                AS data_type
        FROM (DESCRIBE job_archive)) USING (column_name)
    GROUP BY column_name, column_no, data_type"""


def release_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the archive for key uniqueness, timestamp ordering and derived-column consistency."""
    return audit_release(read_archive(spark, data_dir))


RELEASE_AUDIT_SQL = f"""
    SELECT check_name, count(*) FILTER (fails) AS violations, min(row_id) FILTER (fails) AS first_row_id
    FROM (
        SELECT row_id,
            count(*) OVER (PARTITION BY jid) > 1 AS repeated_jid,
            {sql.timestamp("adt")} IS NULL OR {sql.timestamp("sdt")} IS NULL OR {sql.timestamp("edt")} IS NULL
                AS invalid_time,
            NOT invalid_time AND (sdt < adt OR edt < sdt) AS time_order,
            exit_state <> stored_exit_state AS exit_state,
            pclass <> stored_pclass AS pclass,
            NOT isfinite(opint) AS non_finite_opint,
            count(DISTINCT embedding) OVER (PARTITION BY usr, jnam, jobenv_req) > 1 AS vector_varies
        FROM {sql.RECOMPUTED_ARCHIVE})
    UNPIVOT (fails FOR check_name IN (COLUMNS(* EXCLUDE (row_id))))
    GROUP BY check_name"""
