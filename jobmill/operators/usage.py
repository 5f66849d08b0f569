"""Machine usage statistics: user activity, efficiency, energy consumption and queue wait times."""

from pyspark.sql import DataFrame

from jobmill.functions.numbers import floor_log2, is_finite, is_finite_positive
from jobmill.functions.times import HOUR, epoch_seconds
from jobmill.functions.workload import (
    has_plausible_power,
    node_bucket,
    node_hours,
    per_node,
)
from jobmill.operators.features import with_features
from jobmill.operators.relational import (
    aggregate,
    lookup_join,
    with_columns,
    with_columns_no_pushdown,
)


def build_user_profiles(jobs: DataFrame) -> DataFrame:
    """Summarize each user's job volume, outcomes, node hours, period of activity and most frequent job name."""
    node_hours_expr = (
        f"if(nnuma > 0 AND {is_finite_positive('duration')}, {node_hours()}, 0)"
    )
    job_name_stats = aggregate(
        with_columns(jobs, hours=node_hours_expr),
        ["usr", "jnam"],
        named="count(*)",
        failed="count_if(exit_state = 'failed')",
        compute_bound="count_if(pclass = 'compute-bound')",
        node_hours="sum(hours)",
        failed_node_hours="sum(if(exit_state = 'failed', hours, 0))",
        first_adt="min(adt)",
        last_adt="max(adt)",
    )
    return aggregate(
        job_name_stats,
        ["usr"],
        jobs="sum(named)",
        failed="sum(failed)",
        compute_bound="sum(compute_bound)",
        job_names="count(jnam)",
        top_jnam="min_by(jnam, struct(-named, jnam)) FILTER (WHERE jnam IS NOT NULL)",
        node_hours="sum(node_hours)",
        failed_node_hours="sum(failed_node_hours)",
        first_adt="min(first_adt)",
        last_adt="max(last_adt)",
    )


def compute_queue_wait_stats(jobs: DataFrame) -> DataFrame:
    """Compute the mean, median, p90 and maximum seconds from arrival to start, per `ym` and size bucket.

    Percentiles are exact. A cumulative count over one-hour wait bins locates the bin containing each percentile, and
    a second one over that bin's seconds finds the value. No single task has to process all of a month's jobs, or even
    all of its distinct wait times.
    """
    waits = with_columns_no_pushdown(
        jobs.selectExpr("ym", f"{node_bucket()} AS bucket", "adt", "sdt").filter(
            "bucket IS NOT NULL"
        ),
        wait=f"{epoch_seconds('sdt')} - {epoch_seconds('adt')}",
    )
    counts = aggregate(
        waits.filter("wait >= 0"), ["ym", "bucket", "wait"], waiting="count(*)"
    )
    counts = with_columns(counts, hour=f"wait DIV {HOUR}")
    bin_keys = ["ym", "bucket", "hour"]
    hour_bins = with_columns(
        aggregate(
            counts,
            bin_keys,
            in_hour="sum(waiting)",
            waited="sum(double(wait) * waiting)",
            longest="max(wait)",
        ),
        before="sum(in_hour) OVER (PARTITION BY ym, bucket ORDER BY hour) - in_hour",
        jobs="sum(in_hour) OVER (PARTITION BY ym, bucket)",
        waited="sum(waited) OVER (PARTITION BY ym, bucket)",
        longest="max(longest) OVER (PARTITION BY ym, bucket)",
    )
    percentiles = {"median_wait": 50, "p90_wait": 90}
    has_percentile = " OR ".join(
        f"{p} * jobs - 100 * before BETWEEN 1 AND 100 * in_hour"
        for p in percentiles.values()
    )
    candidates = with_columns(
        lookup_join(counts, hour_bins.filter(has_percentile), bin_keys, "inner"),
        at_most="before + sum(waiting) OVER (PARTITION BY ym, bucket, hour ORDER BY wait)",
    )
    return aggregate(
        candidates,
        ["ym", "bucket"],
        jobs="max(jobs)",
        mean_wait="max(waited / jobs)",
        **{
            name: f"min(wait) FILTER (WHERE 100 * at_most >= {p} * jobs)"
            for name, p in percentiles.items()
        },
        max_wait="max(longest)",
    )


def compute_energy_by_frequency(jobs: DataFrame) -> DataFrame:
    """Aggregate energy and node power by performance class and clock frequency, for jobs with plausible readings."""
    is_valid = f"{has_plausible_power()} AND nnuma > 0 AND {is_finite('econ')} AND {is_finite_positive('duration')}"
    totals = aggregate(
        jobs.filter(is_valid),
        ["pclass", "freq_req", "freq_alloc"],
        jobs="count(*)",
        node_hours=f"sum({node_hours()})",
        energy="sum(econ)",
        mean_node_watts=f"avg({per_node('avgpcon')})",
    )
    return with_columns(totals, energy_per_node_hour="try_divide(energy, node_hours)")


def compute_time_limit_usage(jobs: DataFrame) -> DataFrame:
    """Count jobs by exit state and time limit utilization in 10% bins. Bin 10 holds jobs that reached the limit."""
    jobs_with_limit = jobs.filter(
        f"{is_finite_positive('elpl')} AND duration >= 0 AND {is_finite('duration')}"
    )
    return aggregate(
        with_columns(jobs_with_limit, tenth="int(least(10 * duration / elpl, 10))"),
        ["exit_state", "tenth"],
        jobs="count(*)",
        users="count(DISTINCT usr)",
        mean_error_minutes="avg(abs(elpl - duration)) / 60",
    )


def build_roofline_grid(jobs: DataFrame) -> DataFrame:
    """Count released jobs in log2 bins of operational intensity and per-node FLOPS, for a roofline chart."""
    features = with_features(
        jobs.withColumnRenamed("pclass", "stored_pclass").filter("nnuma > 0"),
        elapsed="duration",
    )
    points = with_columns_no_pushdown(
        features, intensity="opint", speed=per_node("flops")
    )
    points = points.filter(
        f"{is_finite_positive('intensity')} AND {is_finite_positive('speed')}"
    )
    return aggregate(
        with_columns(
            points, opint_exp=floor_log2("intensity"), speed_exp=floor_log2("speed")
        ),
        ["opint_exp", "speed_exp"],
        jobs="count(*)",
        compute_bound="count_if(stored_pclass = 'compute-bound')",
        users="count(DISTINCT usr)",
    )
