"""Workload distributions. One scan of a release produces a small counts table from which the reports are derived.

Operators on jobs expect a month column `ym`, which `with_arrival_month` adds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jobmill.functions.numbers import is_finite
from jobmill.functions.times import HOUR, month_of
from jobmill.functions.workload import (
    HIGHEST_WATTS,
    LOWEST_WATTS,
    NODE_BUCKETS,
    POWER_SERIES,
    has_plausible_power,
    node_bucket,
    per_node,
    duration_minutes,
)
from jobmill.operators.relational import (
    aggregate,
    with_overall_rows,
    sum_by_month,
    with_columns,
)
from jobmill.schema import OVERALL

COUNT_KEYS = ("report", "ym", "bucket")
CLASS_REPORTS = ("exit_state", "pclass")
DURATION_REPORTS = ("duration", "duration_overall")

# Bucket expression for each report. Jobs with a null bucket are excluded from that report.
_BUCKET_EXPRS = {
    "ec": "ec",
    "duration": duration_minutes(),
    "jobs": f"if(plausible, '{OVERALL}', NULL)",
    **{report: f"if(plausible, {report}, NULL)" for report in CLASS_REPORTS},
    **{
        series: f"if(plausible, floor({per_node(series)}), NULL)"
        for series in POWER_SERIES
    },
    "duration_overall": f"if(plausible, {duration_minutes()}, NULL)",
    "nodes": f"if(plausible, {node_bucket()}, NULL)",
}
REPORTS = tuple(_BUCKET_EXPRS)
_OVERALL_ONLY_REPORTS = ("duration_overall", "nodes")


def with_arrival_month(jobs: DataFrame) -> DataFrame:
    """Add `ym`, the month in which each job arrived."""
    return with_columns(jobs, ym=month_of("adt"))


def compute_workload_counts(
    jobs: DataFrame, reports: Sequence[str] = REPORTS
) -> DataFrame:
    """Count `jobs` per `report`, `ym` and `bucket` for all requested reports, in one scan and one shuffle.

    Exit codes and monthly durations cover all jobs; the other reports cover those with plausible power readings.
    """
    flagged = with_columns(jobs, plausible=has_plausible_power())
    buckets = flagged.selectExpr(
        "ym", *(f"string({_BUCKET_EXPRS[report]}) AS {report}" for report in reports)
    )
    unpivoted = buckets.unpivot("ym", list(reports), "report", "bucket").filter(
        "bucket IS NOT NULL"
    )
    unpivoted = with_columns(
        unpivoted, ym=f"if(report IN {_OVERALL_ONLY_REPORTS}, '{OVERALL}', ym)"
    )
    return aggregate(unpivoted, COUNT_KEYS, jobs="count(*)")


def count_jobs_by_month(counts: DataFrame) -> DataFrame:
    """Return the monthly count of jobs with plausible power readings."""
    return counts.filter("report = 'jobs'").select("ym", "jobs")


def get_top_exit_codes(counts: DataFrame, places: int = 9) -> DataFrame:
    """Return each month's most frequent exit codes, always followed by an 'Others' row. Ties go to the lower code."""
    ranked = counts.filter("report = 'ec'").selectExpr(
        "ym",
        "bucket",
        "jobs",
        "row_number() OVER (PARTITION BY ym ORDER BY jobs DESC, bigint(bucket)) AS rank",
    )
    code_row = "struct(rank AS place, bucket AS exit_code, jobs)"
    others_row = f"struct({places + 1} AS place, 'Others' AS exit_code, if(rank > {places}, jobs, 0) AS jobs)"
    exploded = ranked.selectExpr(
        "ym",
        f"inline(if(rank > {places}, array({others_row}), array({code_row}, {others_row})))",
    )
    return aggregate(exploded, ["ym", "place", "exit_code"], jobs="sum(jobs)")


def compute_duration_histograms(counts: DataFrame, bins: int = 50) -> DataFrame:
    """Compute equal-width histograms of duration in whole minutes, per month and overall, including empty bins.

    Edges match `numpy.histogram`: the last bin is closed, and a zero-width range is padded by half a minute each way.
    """
    durations = counts.filter(f"report IN {DURATION_REPORTS}").selectExpr(
        "ym", "double(bucket) AS minutes", "jobs"
    )
    month_window = "OVER (PARTITION BY ym)"
    with_bounds = with_columns(
        durations,
        low=f"min(minutes) {month_window}",
        high=f"max(minutes) {month_window}",
    )
    with_bounds = with_columns(
        with_bounds,
        low="if(low = high, low - 0.5D, low)",
        high="if(low = high, high + 0.5D, high)",
    )

    def bin_edge_expr(index: str) -> str:
        return f"if({index} = {bins}, high, ({index}) * ((high - low) / {bins}) + low)"

    # Assign bins by counting edges. Dividing by the bin width can disagree with the reported edges due to rounding.
    bin_index_expr = f"size(filter(sequence(1, {bins}), i -> i < {bins} AND {bin_edge_expr('i')} <= minutes))"
    binned = with_columns(with_bounds, bin_no=bin_index_expr)
    bin_counts = aggregate(binned, ["ym", "low", "high", "bin_no"], jobs="sum(jobs)")
    histograms = aggregate(
        bin_counts,
        ["ym", "low", "high"],
        bins="map_from_entries(collect_list(struct(bin_no, jobs)))",
    )
    return with_columns(
        histograms, bin_no=f"explode(sequence(0, {bins - 1}))"
    ).selectExpr(
        "ym",
        "bin_no",
        f"{bin_edge_expr('bin_no')} AS low_edge",
        f"{bin_edge_expr('bin_no + 1')} AS high_edge",
        "coalesce(try_element_at(bins, bin_no), 0) AS jobs",
    )


def jobs_by_node_bucket(counts: DataFrame) -> DataFrame:
    """Count jobs with plausible power readings per node-count bucket, including empty buckets."""
    structs = ", ".join(
        f"""struct({bucket_no} AS bucket_no, '{bucket_name}' AS bucket,
                   coalesce(sum(jobs) FILTER (WHERE bucket = '{bucket_name}'), 0) AS jobs)"""
        for bucket_no, bucket_name in enumerate(NODE_BUCKETS, start=1)
    )
    return aggregate(
        counts.filter("report = 'nodes'"), [], buckets=f"array({structs})"
    ).selectExpr("inline(buckets)")


def compute_stacked_class_counts(counts: DataFrame) -> DataFrame:
    """Compute monthly exit state and performance class counts for stacked charts, zero-filling missing categories."""
    class_counts = counts.filter(f"report IN {CLASS_REPORTS}")
    class_counts = class_counts.withColumnsRenamed(
        {"report": "dimension", "bucket": "category"}
    )
    monthly_counts = aggregate(
        class_counts,
        ["dimension", "ym"],
        present="map_from_entries(collect_list(struct(category, jobs)))",
        month_total="sum(jobs)",
    )
    category_totals = aggregate(
        class_counts, ["dimension", "category"], category_total="sum(jobs)"
    )
    categories = aggregate(
        category_totals,
        ["dimension"],
        legend="collect_list(struct(category, category_total))",
    )
    return (
        monthly_counts.join(categories, "dimension")
        .selectExpr("*", "inline(legend)")
        .selectExpr(
            "dimension",
            "ym",
            "category",
            "coalesce(try_element_at(present, category), 0) AS jobs",
            "aggregate(map_entries(present), 0L, (base, e) -> base + if(e.key < category, e.value, 0)) AS stack_base",
            "category_total",
            "month_total",
        )
    )


def compute_power_distribution(counts: DataFrame) -> DataFrame:
    """Count jobs in one-watt bins of minimum, mean and maximum node power, per month and overall."""
    power_counts = counts.filter(f"report IN {POWER_SERIES}")
    watt_counts = power_counts.selectExpr(
        "report AS series", "ym", "int(bucket) AS watt", "jobs"
    )
    return aggregate(
        with_overall_rows(watt_counts), ["series", "ym", "watt"], jobs="sum(jobs)"
    )


def summarize_power_filter(jobs: DataFrame) -> DataFrame:
    """Count jobs per month by power filter result: 'plausible' or the reason for exclusion."""
    readings = ", ".join(per_node(series) for series in POWER_SERIES)
    status_expr = f"""CASE
        WHEN nnuma = 0 THEN 'no_nodes'
        WHEN NOT ({" AND ".join(is_finite(series) for series in POWER_SERIES)}) THEN 'not_finite'
        WHEN least({readings}) <= {LOWEST_WATTS} THEN 'too_low'
        WHEN greatest({readings}) >= {HIGHEST_WATTS} THEN 'too_high'
        ELSE 'plausible' END"""
    counts = aggregate(
        with_columns(jobs, verdict=status_expr),
        ["ym", "verdict"],
        jobs="count(*)",
        failed_jobs="count_if(exit_state = 'failed')",
    )
    return with_columns(counts, month_share="jobs / sum(jobs) OVER (PARTITION BY ym)")


def summarize_by_month(jobs: DataFrame) -> DataFrame:
    """Count jobs per month and overall, breaking down those with plausible power by duration, outcome and class."""
    monthly_counts = aggregate(
        with_columns(jobs, plausible=has_plausible_power()),
        ["ym"],
        jobs="count(*)",
        plausible_jobs="count_if(plausible)",
        short_jobs=f"count_if(plausible AND duration < {HOUR})",
        completed="count_if(plausible AND ec = 0)",
        failed="count_if(plausible AND ec <> 0)",
        compute_bound="count_if(plausible AND pclass = 'compute-bound')",
        memory_bound="count_if(plausible AND pclass = 'memory-bound')",
    )
    return sum_by_month(with_overall_rows(monthly_counts))
