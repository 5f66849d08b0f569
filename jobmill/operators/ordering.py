"""Row numbers and running totals over groups too large for one task.

A window function processes each group in a single task. These operators split a group into ordered chunks, process
the chunks in parallel, and run the group-level window over just one summary row per chunk.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jobmill.functions.times import DAY, period_index
from jobmill.operators.relational import aggregate, with_join_hint, with_columns
from jobmill.storage.workspace import Workspace, checkpoint

_CHUNK_SUMMARY_BYTES = 256
_CHUNK_SECONDS = 7 * DAY


def with_row_number_across_chunks(
    df: DataFrame, group_cols: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers per group, ordered by `_chunk` and `_position`, and drop those two columns.

    A chunk is a file, file split or partition within which `_position` increments by one. Both columns must come
    from materialized data, because `df` is read twice.
    """
    chunk_stats = aggregate(
        df, [*group_cols, "_chunk"], size="count(*)", last="max(_position)"
    )
    cumulative_count = (
        f"sum(size) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY _chunk)"
    )
    offsets = checkpoint(
        chunk_stats.selectExpr(
            *group_cols, "_chunk", f"{cumulative_count} - 1 - last AS _shift"
        )
    )
    joined = df.join(
        with_join_hint(offsets, offsets.count() * _CHUNK_SUMMARY_BYTES),
        [*group_cols, "_chunk"],
    )
    return with_columns(joined, **{output_col: f"_position + _shift + {start}"}).drop(
        "_chunk", "_position", "_shift"
    )


def with_ordered_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    workspace: Workspace,
) -> DataFrame:
    """Add zero-based row numbers per group using a distributed sort. `order_cols` must be unique within a group."""
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    indexed = with_columns(
        sorted_df,
        _chunk="spark_partition_id()",
        _position="monotonically_increasing_id()",
    )
    return with_row_number_across_chunks(
        workspace.stage(indexed), group_cols, output_col
    )


def with_range_index(
    df: DataFrame, key: str, lower_bounds: DataFrame, num_ranges: int
) -> DataFrame:
    """Add `_range`, the zero-based index of the range containing `key`, by binary search on `lower_bounds.start`."""
    steps = ", ".join(str(2**bit) for bit in reversed(range(num_ranges.bit_length())))
    index_expr = f"aggregate(array({steps}), 0, (low, step) -> if(get(_starts, low + step) <= {key}, low + step, low))"
    with_bounds = df.withColumn(
        "_starts", lower_bounds.selectExpr("sort_array(collect_list(start))").scalar()
    )
    return with_columns(with_bounds, _range=index_expr).drop("_starts")


def accumulate_over_time(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Replace columns with their running sums or maxima within each group, up to and including the current row.

    `df` must have at most one row per group and epoch second (`time_col`), which caps a chunk's row count at the
    number of seconds in a week.
    """
    keys = ", ".join(group_cols)
    agg_funcs = {name: "sum" for name in sums} | {name: "max" for name in maxima}
    # A nullable `_chunk` would add a filter to only one side of the join, preventing shuffle reuse.
    chunked = with_columns(
        df, _chunk=f"coalesce({period_index(time_col, _CHUNK_SECONDS)}, 0)"
    )

    running_window = f"OVER (PARTITION BY {keys}, _chunk ORDER BY {time_col} ROWS UNBOUNDED PRECEDING)"
    running_aggs = with_columns(
        chunked,
        **{
            name: f"{func}({name}) {running_window}" for name, func in agg_funcs.items()
        },
    )

    chunk_aggs = aggregate(
        chunked,
        [*group_cols, "_chunk"],
        **{name: f"{func}({name})" for name, func in agg_funcs.items()},
    )
    prior_window = f"OVER (PARTITION BY {keys} ORDER BY _chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    prior_aggs = chunk_aggs.selectExpr(
        *group_cols,
        "_chunk",
        *(
            f"{func}({name}) {prior_window} AS _before_{name}"
            for name, func in agg_funcs.items()
        ),
    )
    return with_columns(
        running_aggs.join(prior_aggs, [*group_cols, "_chunk"]),
        **{name: f"{name} + coalesce(_before_{name}, 0)" for name in sums},
        **{name: f"greatest({name}, _before_{name})" for name in maxima},
    ).select(*df.columns)
