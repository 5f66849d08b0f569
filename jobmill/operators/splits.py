"""Train/test splits by arrival time. Timestamps are compared as strings, in byte order, and never parsed."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from jobmill.operators.relational import aggregate
from jobmill.storage.workspace import Workspace

DEFAULT_TRAIN_RATIO = 0.8

# The first pass counts arrivals by date prefix. Later passes extend the prefix within a single bucket.
_DATE_CHARACTERS = 10
_FURTHER_CHARACTERS = 16
_MOST_BUCKETS = 100_000


class NoJobsError(ValueError):
    """Raised when there are no jobs to split."""


@dataclass(frozen=True)
class SplitPoint:
    """The split boundary for a train ratio: `train_rows` of `total_rows` arrived at or before `threshold`."""

    rank: int
    threshold: str
    train_rows: int
    total_rows: int

    @property
    def test_rows(self) -> int:
        return self.total_rows - self.train_rows


@dataclass
class _PrefixSearchState:
    """Search state: the arrival time at `rank` starts with `prefix`, and `below` arrivals sort before that prefix."""

    rank: int
    prefix: str = ""
    below: int = 0
    cut: SplitPoint | None = None

    def narrow(
        self, arrivals: DataFrame, buckets: list[Row], total: int, tolerance: float
    ) -> None:
        for bucket in (
            bucket for bucket in buckets if bucket.prefix.startswith(self.prefix)
        ):
            cumulative_count = self.below + bucket.jobs
            if cumulative_count >= self.rank:
                break
            self.below = cumulative_count
        self.prefix = bucket.prefix
        if bucket.longest == len(bucket.prefix):
            self.cut = SplitPoint(self.rank, bucket.prefix, cumulative_count, total)
        elif tolerance and cumulative_count - self.rank <= tolerance * total:
            latest = (
                arrivals.filter(F.startswith("adt", F.lit(bucket.prefix)))
                .orderBy(F.desc("adt"))
                .first()
            )
            self.cut = SplitPoint(self.rank, latest.adt, cumulative_count, total)


def validate_train_ratio(ratio: float) -> None:
    if not 0 < ratio < 1:
        raise ValueError(
            f"The train ratio must lie strictly between 0 and 1, not {ratio}"
        )


def find_split_points(
    jobs: DataFrame, ratios: Sequence[float], tolerance: float = 0.0
) -> list[SplitPoint]:
    """Find the k-th smallest `adt` for each ratio, where k is the ratio times the row count, rounded up.

    To avoid a global sort, arrivals are counted by date, then by a longer prefix within the bucket containing rank k,
    until that bucket holds a single value. This usually takes two scans of one column, the second with a pushed-down
    filter. If a bucket ends within `tolerance` (a fraction of all rows) of rank k, the search stops early at its last
    arrival instead of counting its individual values. `jobs` should be materialized.
    """
    for ratio in ratios:
        validate_train_ratio(ratio)
    arrivals = jobs.select("adt").filter("adt IS NOT NULL")
    prefix_len, buckets = _count_buckets(arrivals, 0, _DATE_CHARACTERS)
    total = sum(bucket.jobs for bucket in buckets)
    if not total:
        raise NoJobsError(
            "There is no usable job to split: the input is empty, or cleaning dropped every row"
        )
    searches = [
        _PrefixSearchState(min(math.ceil(total * ratio), total)) for ratio in ratios
    ]
    pending = searches
    while True:
        for search in pending:
            search.narrow(arrivals, buckets, total, tolerance)
        pending = [search for search in searches if search.cut is None]
        if not pending:
            return [search.cut for search in searches]
        predicate = reduce(
            or_, (F.startswith("adt", F.lit(search.prefix)) for search in pending)
        )
        prefix_len, buckets = _count_buckets(
            arrivals.filter(predicate), prefix_len, max(prefix_len, _FURTHER_CHARACTERS)
        )


def _count_buckets(
    arrivals: DataFrame, prefix_len: int, step: int
) -> tuple[int, list[Row]]:
    """Count arrivals by a prefix `step` characters longer, halving `step` if there are too many buckets to collect."""
    agg_exprs = {"jobs": "count(*)", "longest": "max(length(adt))"}
    counts = aggregate(
        arrivals.selectExpr("adt", f"left(adt, {prefix_len + step}) AS prefix"),
        ["prefix"],
        **agg_exprs,
    )
    if step == 1:
        return prefix_len + 1, sorted(counts.collect())
    buckets = counts.orderBy("prefix").take(_MOST_BUCKETS + 1)
    if len(buckets) > _MOST_BUCKETS:
        return _count_buckets(arrivals, prefix_len, step // 2)
    return prefix_len + step, buckets


def assign_split(threshold: str) -> Column:
    """Return 'train' for jobs that arrived at or before the threshold, and 'test' otherwise."""
    return F.when(F.col("adt") <= threshold, "train").otherwise("test")


def with_temporal_split(
    jobs: DataFrame, ratio: float = DEFAULT_TRAIN_RATIO
) -> DataFrame:
    """Add a `split` column assigning the earliest `ratio` of jobs to 'train', including ties at the threshold."""
    try:
        (split_point,) = find_split_points(jobs, [ratio])
    except NoJobsError:
        return jobs.withColumn("split", F.lit("test"))
    return jobs.withColumn("split", assign_split(split_point.threshold))


def count_split_changes(
    stored: DataFrame, added: DataFrame, ratio: float = DEFAULT_TRAIN_RATIO
) -> DataFrame:
    """Count jobs by old and new split after recomputing the split with the `added` jobs, whose old split is 'none'."""
    combined = stored.selectExpr("adt", "true AS is_stored").union(
        added.selectExpr("adt", "false")
    )
    arrivals = Workspace(stored.sparkSession).stage(combined)
    (old,), (new,) = find_split_points(
        arrivals.filter("is_stored"), [ratio]
    ), find_split_points(arrivals, [ratio])
    old_split = F.when(F.col("is_stored"), assign_split(old.threshold)).otherwise(
        "none"
    )
    assignments = arrivals.withColumns(
        {"old_split": old_split, "new_split": assign_split(new.threshold)}
    )
    transitions = aggregate(assignments, ["old_split", "new_split"], jobs="count(*)")
    return transitions.withColumns(
        {"old_threshold": F.lit(old.threshold), "new_threshold": F.lit(new.threshold)}
    )
