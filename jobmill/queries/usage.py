"""Cluster usage queries over the archived release."""

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators import timeline, usage
from jobmill.operators.distributions import with_arrival_month
from jobmill.queries import sql_fragments as sql
from jobmill.queries.tables import read_archive


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's job count, failures, performance class, node hours and most frequent job name."""
    return usage.build_user_profiles(read_archive(spark, data_dir))


USER_PROFILES_SQL = """
    SELECT usr, count(*) AS jobs, count(*) FILTER (exit_state = 'failed') AS failed,
        count(*) FILTER (pclass = 'compute-bound') AS compute_bound, count(DISTINCT jnam) AS job_names,
        first(jnam ORDER BY named DESC, jnam) AS top_jnam, sum(held) AS node_hours,
        sum(if(exit_state = 'failed', held, 0)) AS failed_node_hours, min(adt) AS first_adt, max(adt) AS last_adt
    FROM (
        SELECT *, count(*) OVER (PARTITION BY usr, jnam) AS named,
            if(nnuma > 0 AND duration > 0 AND isfinite(duration), nnuma * duration / 3600, 0) AS held
        FROM job_archive)
    GROUP BY usr"""


def queue_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute queue wait statistics (arrival to start) by month and job size."""
    return usage.compute_queue_wait_stats(
        with_arrival_month(read_archive(spark, data_dir))
    )


QUEUE_WAITS_SQL = f"""
    SELECT ym, bucket, len(waits) AS jobs, list_avg(waits) AS mean_wait, waits[(jobs + 1) // 2] AS median_wait,
        waits[(9 * jobs + 9) // 10] AS p90_wait, waits[-1] AS max_wait
    FROM (
        SELECT {sql.MONTH} AS ym, bucket, list(wait ORDER BY wait) AS waits
        FROM (SELECT *, date_diff('second', {sql.timestamp("adt")}, {sql.timestamp("sdt")}) AS wait FROM job_archive)
        JOIN {sql.NODE_BUCKETS} ON nnuma >= low AND nnuma < high
        WHERE wait >= 0 GROUP BY ALL)"""


def energy_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy and node power of compute-bound and memory-bound jobs, per clock rate asked for and allocated."""
    return usage.compute_energy_by_frequency(read_archive(spark, data_dir))


ENERGY_BY_FREQUENCY_SQL = f"""
    SELECT pclass, freq_req, freq_alloc, count(*) AS jobs, sum(nnuma * duration / 3600) AS node_hours,
        sum(econ) AS energy, avg(avgpcon / nnuma) AS mean_node_watts, energy / node_hours AS energy_per_node_hour
    FROM job_archive WHERE {sql.HAS_PLAUSIBLE_POWER} AND nnuma > 0 AND isfinite(econ) AND isfinite(duration) AND duration > 0
    GROUP BY pclass, freq_req, freq_alloc"""


def time_limit_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time limit usage. The limit is the user's own duration estimate, a baseline any model must beat."""
    return usage.compute_time_limit_usage(read_archive(spark, data_dir))


TIME_LIMIT_USE_SQL = """
    SELECT exit_state, least(floor((10 * duration) / elpl), 10)::INTEGER AS tenth, count(*) AS jobs,
        count(DISTINCT usr) AS users, avg(abs(elpl - duration)) / 60 AS mean_error_minutes
    FROM job_archive WHERE isfinite(elpl) AND elpl > 0 AND isfinite(duration) AND duration >= 0 GROUP BY ALL"""


def roofline_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin jobs on a logarithmic grid of operational intensity and FLOP/s per node."""
    return usage.build_roofline_grid(read_archive(spark, data_dir))


ROOFLINE_GRID_SQL = f"""
    WITH powers AS (
        SELECT exponent::INTEGER AS exponent, pow(2, exponent) AS low FROM range(-1074, 1024) AS r(exponent))
    SELECT across.exponent AS opint_exp, upward.exponent AS speed_exp, count(*) AS jobs,
        count(*) FILTER (stored_pclass = 'compute-bound') AS compute_bound, count(DISTINCT usr) AS users
    FROM (
        SELECT *, flops / nnuma AS speed FROM {sql.RECOMPUTED_ARCHIVE}
        WHERE nnuma > 0 AND isfinite(opint) AND isfinite(speed))
    ASOF JOIN powers AS across ON opint >= across.low
    ASOF JOIN powers AS upward ON speed >= upward.low
    GROUP BY ALL"""


def hourly_machine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cluster's running jobs, occupied nodes and power draw per hour."""
    return timeline.compute_hourly_load(read_archive(spark, data_dir))


_RUNS = f"""(
    SELECT nnuma, avgpcon, {sql.timestamp("sdt")} AS began, {sql.timestamp("edt")} AS ended FROM job_archive
    WHERE nnuma > 0 AND ended > began AND ended <= began + INTERVAL 31 DAY)"""

HOURLY_MACHINE_LOAD_SQL = f"""
    SELECT clock::VARCHAR AS hour_start, count(*) AS running_jobs, sum(nnuma::DOUBLE * inside) / 3600 AS mean_nodes,
        sum(if(isfinite(avgpcon) AND avgpcon > 0, avgpcon, 0) * inside) / 3600 AS mean_watts
    FROM (
        SELECT *, date_diff('second', greatest(began, clock), least(ended, clock + INTERVAL 1 HOUR)) AS inside
        FROM (SELECT *, unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) AS clock FROM {_RUNS}))
    GROUP BY clock"""


def daily_peak_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak concurrent node usage and the time it was first reached."""
    return timeline.compute_daily_peaks(read_archive(spark, data_dir))


DAILY_PEAK_NODES_SQL = f"""
    WITH runs AS MATERIALIZED {_RUNS},
        instants AS (
            SELECT began AS instant FROM runs
            UNION SELECT unnest(range(began::DATE::TIMESTAMP, ended, INTERVAL 1 DAY)) FROM runs)
    SELECT instant::DATE AS run_day, sum(nnuma)::BIGINT AS peak_nodes, instant::VARCHAR AS peak_at,
        count(*) AS jobs_at_peak
    FROM instants JOIN runs ON began <= instant AND instant < ended
    GROUP BY instant QUALIFY row_number() OVER (PARTITION BY run_day ORDER BY peak_nodes DESC, instant) = 1"""


def submission_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's submissions into bursts to find the sweeps and job arrays that dominate job counts."""
    return timeline.find_submission_bursts(read_archive(spark, data_dir))


SUBMISSION_BURSTS_SQL = f"""
    WITH arrivals AS (
        SELECT *, date_diff('second', lag(arrived) OVER (PARTITION BY usr ORDER BY arrived), arrived) AS pause
        FROM (SELECT *, {sql.timestamp("adt")} AS arrived FROM job_archive) WHERE arrived IS NOT NULL)
    SELECT usr, min(adt) AS first_adt, max(adt) AS last_adt, count(*) AS jobs, count(DISTINCT jnam) AS job_names,
        count(*) FILTER (exit_state = 'failed') AS failed
    FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY usr ORDER BY arrived) AS burst FROM arrivals)
    GROUP BY usr, burst"""


def previous_run_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features from runs with the same user and job name that ended before each job arrived."""
    return timeline.compute_previous_run_features(read_archive(spark, data_dir))


PREVIOUS_RUN_FEATURES_SQL = f"""
    WITH jobs AS MATERIALIZED (
        SELECT row_id, usr, jnam, duration, exit_state,
            {sql.timestamp("adt")} AS arrived, {sql.timestamp("edt")} AS ended
        FROM job_archive)
    SELECT job.row_id, count(run.row_id) AS earlier_runs,
        count(*) FILTER (run.exit_state = 'failed') AS earlier_failures,
        arg_max(run.row_id, (run.ended, run.row_id)) AS prev_row_id,
        arg_max(run.duration, (run.ended, run.row_id)) AS prev_duration,
        arg_max(run.exit_state, (run.ended, run.row_id)) AS prev_exit_state
    FROM jobs AS job LEFT JOIN (FROM jobs WHERE ended >= arrived) AS run
        ON run.usr = job.usr AND run.jnam = job.jnam AND run.ended < job.arrived
    GROUP BY job.row_id"""
