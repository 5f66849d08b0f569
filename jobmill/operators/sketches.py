"""Approximate statistics from fixed-size mergeable sketches, for releases where exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jobmill.functions.numbers import is_finite
from jobmill.functions.workload import has_plausible_power, per_node
from jobmill.operators.relational import aggregate, with_overall_rows

SKETCHED_FEATURES = ("jid", "usr", "jnam")

# 2^15 HyperLogLog registers: 32 KB per sketch and a standard error near 0.6%.
_REGISTER_BITS = 15
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def build_identifier_sketches(release: DataFrame) -> DataFrame:
    """Return the job count and a HyperLogLog `sketch` of distinct values per `file_name` and `feature`."""
    sketch_exprs = {
        feature: f"hll_sketch_agg({feature}, {_REGISTER_BITS})"
        for feature in SKETCHED_FEATURES
    }
    monthly_sketches = aggregate(
        release, ["file_name"], jobs="count(*)", **sketch_exprs
    )
    return monthly_sketches.unpivot(
        ["file_name", "jobs"], list(SKETCHED_FEATURES), "feature", "sketch"
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts from sketches alone, so adding a month needs no rescan."""
    return sketches.selectExpr(
        "file_name",
        "feature",
        "jobs",
        "hll_sketch_estimate(sketch) AS in_month",
        """hll_sketch_estimate(
               hll_union_agg(sketch) OVER (PARTITION BY feature ORDER BY file_name ROWS UNBOUNDED PRECEDING)
           ) AS to_date""",
    )


def estimate_monthly_quantiles(
    jobs: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of finite durations and plausible mean node power, per `ym` and overall.

    Each estimate is an observed value, not an interpolated one.
    """
    measures = jobs.selectExpr(
        "ym",
        f"if({is_finite('duration')}, duration, NULL) AS duration",
        f"if({has_plausible_power()}, {per_node('avgpcon')}, NULL) AS node_watts",
    )
    values = measures.unpivot("ym", None, "measure", "value").filter(
        "value IS NOT NULL"
    )
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summaries = aggregate(
        with_overall_rows(values),
        ["measure", "ym"],
        value_count="count(*)",
        estimates=f"percentile_approx(value, array({probabilities}), {_QUANTILE_ACCURACY})",
    )
    explode_expr = f"explode(map_from_arrays(array({', '.join(map(str, percentiles))}), estimates)) AS (level, estimate)"
    return summaries.selectExpr("*", explode_expr).select(
        "measure", "ym", "level", "value_count", "estimate"
    )
