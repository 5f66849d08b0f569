"""Time-series analysis of jobs: machine load, submission bursts and per-job history.

Jobs are pre-aggregated per second, hour or time slot before any window function is applied. Window size therefore
depends on the time range rather than the job count, even when the data is skewed towards one user or timestamp.
"""

from pyspark.sql import DataFrame

from jobmill.functions.numbers import is_finite_positive
from jobmill.functions.times import (
    DAY,
    HOUR,
    epoch_seconds,
    period_index,
    format_epoch_seconds,
)
from jobmill.operators.ordering import accumulate_over_time
from jobmill.operators.relational import (
    aggregate,
    lookup_join,
    with_columns,
    with_columns_no_pushdown,
)

MAX_RUN_SECONDS = 31 * DAY
BURST_GAP_SECONDS = 1800


def get_run_intervals(jobs: DataFrame) -> DataFrame:
    """Return jobs with allocated nodes and their run interval [`began`, `ended`) in epoch seconds.

    Runs longer than a month are dropped as invalid.
    """
    runs = with_columns_no_pushdown(
        jobs.filter("nnuma > 0"), began=epoch_seconds("sdt"), ended=epoch_seconds("edt")
    )
    return runs.filter(f"ended - began BETWEEN 1 AND {MAX_RUN_SECONDS}")


def compute_hourly_load(jobs: DataFrame) -> DataFrame:
    """Compute the running job count and the mean nodes and watts in use for each clock hour with a run.

    Runs with the same first and last hour are pre-aggregated before being exploded into one row per hour.
    """
    intervals = with_columns(
        get_run_intervals(jobs),
        first_hour=period_index("began", HOUR),
        last_hour=period_index("ended - 1", HOUR),
        nodes="double(nnuma)",
        watts=f"if({is_finite_positive('avgpcon')}, avgpcon, 0)",
    )
    overlap_seconds = {
        "first": f"least(ended, (first_hour + 1) * {HOUR}) - began",
        "full": f"{HOUR}",
        "last": f"ended - last_hour * {HOUR}",
    }
    sum_exprs = {
        f"{metric}_{part}": f"sum({metric} * ({seconds}))"
        for metric in ("nodes", "watts")
        for part, seconds in overlap_seconds.items()
    }
    intervals = aggregate(
        intervals, ["first_hour", "last_hour"], runs="count(*)", **sum_exprs
    )

    def mean_sql(metric: str) -> str:
        usage = f"CASE hour WHEN first_hour THEN {metric}_first WHEN last_hour THEN {metric}_last ELSE {metric}_full END"
        return f"sum({usage}) / {HOUR}"

    hours = with_columns(intervals, hour="explode(sequence(first_hour, last_hour))")
    load = aggregate(
        hours,
        ["hour"],
        running_jobs="sum(runs)",
        mean_nodes=mean_sql("nodes"),
        mean_watts=mean_sql("watts"),
    )
    return load.selectExpr(
        f"{format_epoch_seconds(f'hour * {HOUR}')} AS hour_start",
        "running_jobs",
        "mean_nodes",
        "mean_watts",
    )


def compute_daily_peaks(jobs: DataFrame) -> DataFrame:
    """Compute peak node usage, when it was first reached and the job count at that time, per UTC day with a run.

    Runs are split at midnight, so each day's running sum covers at most 86,400 rows and is independent of other days.
    """
    days_expr = f"explode(sequence({period_index('began', DAY)}, {period_index('ended - 1', DAY)}))"
    deltas = with_columns(get_run_intervals(jobs), day=days_expr).selectExpr(
        "day",
        f"stack(2, greatest(began, day * {DAY}), nnuma, 1, ended, -nnuma, -1) AS (second, nodes, jobs)",
    )
    deltas = deltas.filter(f"second < (day + 1) * {DAY}")
    deltas = aggregate(deltas, ["day", "second"], nodes="sum(nodes)", jobs="sum(jobs)")
    running_window = "OVER (PARTITION BY day ORDER BY second ROWS UNBOUNDED PRECEDING)"
    load = with_columns(
        deltas, nodes=f"sum(nodes) {running_window}", jobs=f"sum(jobs) {running_window}"
    )
    return aggregate(
        load,
        ["day"],
        peak="max_by(struct(nodes, second, jobs), struct(nodes, -second))",
    ).selectExpr(
        "date_from_unix_date(int(day)) AS run_day",
        "peak.nodes AS peak_nodes",
        f"{format_epoch_seconds('peak.second')} AS peak_at",
        "peak.jobs AS jobs_at_peak",
    )


def find_submission_bursts(
    jobs: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's submissions into bursts whose consecutive arrivals are at most `gap_seconds` apart.

    Arrivals in the same `gap_seconds` slot always share a burst, so sessionization runs over slots instead of jobs.
    """
    arrivals = with_columns_no_pushdown(jobs, arrived=epoch_seconds("adt")).filter(
        "arrived IS NOT NULL"
    )
    job_name_stats = aggregate(
        with_columns(arrivals, slot=period_index("arrived", gap_seconds)),
        ["usr", "slot", "jnam"],
        first="min(arrived)",
        last="max(arrived)",
        jobs="count(*)",
        failed="count_if(exit_state = 'failed')",
    )
    user_window = "OVER (PARTITION BY usr ORDER BY slot)"
    slots = aggregate(
        job_name_stats, ["usr", "slot"], first="min(first)", last="max(last)"
    )
    slots = with_columns(
        slots,
        opening=f"if(first - lag(last) {user_window} <= {gap_seconds}, NULL, first)",
    )
    slots = slots.selectExpr("usr", "slot", f"max(opening) {user_window} AS opened")
    bursts = aggregate(
        lookup_join(job_name_stats, slots, ["usr", "slot"]),
        ["usr", "opened"],
        closed="max(last)",
        jobs="sum(jobs)",
        job_names="count(DISTINCT jnam)",
        failed="sum(failed)",
    )
    return bursts.selectExpr(
        "usr",
        f"{format_epoch_seconds('opened')} AS first_adt",
        f"{format_epoch_seconds('closed')} AS last_adt",
        "jobs",
        "job_names",
        "failed",
    )


def compute_previous_run_features(jobs: DataFrame) -> DataFrame:
    """Compute point-in-time features per `row_id` from jobs of the same user and name that ended before it arrived.

    The features are the run count, the failure count, and the `row_id`, duration and exit state of the last run to end.
    """
    series_keys = ["usr", "jnam"]
    with_epochs = with_columns_no_pushdown(
        jobs, arrived=epoch_seconds("adt"), ended=epoch_seconds("edt")
    )
    # Each job emits a lookup event at its arrival and a completion event one second after its end.
    events = with_epochs.filter("arrived IS NOT NULL").selectExpr(
        *series_keys,
        "duration",
        "exit_state = 'failed' AS has_failed",
        "stack(2, arrived, NULL, if(ended >= arrived, ended + 1, NULL), row_id) AS (second, run)",
    )
    per_second = aggregate(
        events.filter("second IS NOT NULL"),
        [*series_keys, "second"],
        finished="count(run)",
        failed="count(run) FILTER (WHERE has_failed)",
        latest="""if(count(run) > 0,
                     struct(second, max(run) AS row_id, max_by(duration, run) AS duration,
                            max_by(has_failed, run) AS has_failed),
                     NULL)""",
    )
    history = accumulate_over_time(
        per_second,
        series_keys,
        "second",
        sums=["finished", "failed"],
        maxima=["latest"],
    )
    arrivals = jobs.selectExpr(
        "row_id", *series_keys, f"{epoch_seconds('adt')} AS second"
    )
    return lookup_join(arrivals, history, [*series_keys, "second"]).selectExpr(
        "row_id",
        "coalesce(finished, 0) AS earlier_runs",
        "coalesce(failed, 0) AS earlier_failures",
        "latest.row_id AS prev_row_id",
        "latest.duration AS prev_duration",
        "CASE latest.has_failed WHEN true THEN 'failed' WHEN false THEN 'completed' END AS prev_exit_state",
    )
