"""Assign rows to partitions of bounded size, in a layout reproducible from a narrow projection of the same rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jobmill.operators.relational import aggregate, with_join_hint, with_columns
from jobmill.session import create_small_df

# Matches one row group of a stored table.
ROWS_PER_TASK = 64_000

_LAYOUT_ROW_BYTES = 128


def with_partition_range(
    df: DataFrame, group_cols: Sequence[str], hash_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the rows with their partition range (`_tasks` partitions from `_first_task`) and the partition count.

    Each group is hashed on `hash_cols` into buckets of about `ROWS_PER_TASK` rows. A bucket gets a single partition
    unless duplicate values make it too large. One count per bucket is collected to the driver.
    """

    def join_layout(
        df: DataFrame, layout: list[tuple], schema: str, *keys: str
    ) -> DataFrame:
        layout_df = create_small_df(df.sparkSession, layout, schema)
        return df.join(
            with_join_hint(layout_df, len(layout) * _LAYOUT_ROW_BYTES),
            list(keys),
            "left",
        )

    grouped = with_columns(df, _group=f"xxhash64({', '.join(['0', *group_cols])})")
    buckets_per_group = aggregate(
        grouped, ["_group"], lots=f"ceil(count(*) / {ROWS_PER_TASK})"
    ).collect()
    with_num_buckets = join_layout(
        grouped, buckets_per_group, "_group bigint, _lots bigint", "_group"
    )
    bucketed = with_columns(
        with_num_buckets, _lot=f"pmod(xxhash64({', '.join(hash_cols)}), _lots)"
    )

    ranges, num_partitions = [], 0
    for group_hash, bucket, row_count in sorted(
        aggregate(bucketed, ["_group", "_lot"], size="count(*)").collect()
    ):
        ranges.append(
            (
                group_hash,
                bucket,
                num_partitions,
                max(1, round(row_count / ROWS_PER_TASK)),
            )
        )
        num_partitions += ranges[-1][-1]
    result = join_layout(
        bucketed,
        ranges,
        "_group bigint, _lot bigint, _first_task int, _tasks int",
        "_group",
        "_lot",
    )
    return result.drop("_group", "_lots", "_lot"), max(1, num_partitions)
