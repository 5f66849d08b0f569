"""Skew-aware tiling that co-locates the rows of a bucket for pairwise comparison.

Both layouts keep each tile within one partition and sort partitions by `TILE_KEYS`. A tile has at most about
2 * `slice_rows` rows. A bucket within that limit is a single tile, and a larger one is split into slices by the hash
of `key`. The input is scanned twice.
"""

from pyspark.sql import DataFrame

from jobmill.llm.support.frames import NARROW_ROW_BYTES
from jobmill.operators.relational import aggregate, with_join_hint, with_columns
from jobmill.storage.workspace import Workspace

TILE_KEYS = ("bucket", "low_slice", "high_slice")


def assign_all_pairs_tiles(
    df: DataFrame,
    key: str,
    slice_rows: int,
    workspace: Workspace,
    passive: str = "false",
) -> DataFrame:
    """Co-locate every pair of rows in a `bucket`. Each pair of slices forms a tile that any task can process.

    Rows matching the SQL predicate `passive` do not need to be compared with each other, so the number of tiles grows
    only linearly with their count.
    """
    sliced_df = _assign_slices(df, key, slice_rows, workspace, passive)
    partner_slices_expr = f"array_remove(sequence(0, if({passive}, _active, _active + _passive) - 1), _slice)"
    return _gathered(
        with_columns(
            sliced_df, _partner=f"explode(coalesce({partner_slices_expr}, array(0L)))"
        ),
        df.columns,
        key,
    )


def assign_single_slice_tiles(
    df: DataFrame, key: str, slice_rows: int, workspace: Workspace
) -> DataFrame:
    """Co-locate each row with a pseudo-random subset of its `bucket`, using one tile per slice."""
    return _gathered(
        with_columns(_assign_slices(df, key, slice_rows, workspace), _partner="_slice"),
        df.columns,
        key,
    )


def _assign_slices(
    df: DataFrame,
    key: str,
    slice_rows: int,
    workspace: Workspace,
    passive: str = "false",
) -> DataFrame:
    """Add `_slice` and, for oversized buckets, the `_active` and `_passive` slice counts. Active slices come first."""
    bucket_counts = aggregate(
        df,
        ["bucket"],
        active=f"count_if(NOT ({passive}))",
        passive=f"count_if({passive})",
    )
    oversized_buckets = workspace.stage(
        bucket_counts.filter(f"active + passive > {2 * slice_rows}").selectExpr(
            "bucket",
            f"ceil(active / {slice_rows}) AS _active",
            f"ceil(passive / {slice_rows}) AS _passive",
        )
    )
    joined_df = df.join(
        with_join_hint(oversized_buckets, oversized_buckets.count() * NARROW_ROW_BYTES),
        "bucket",
        "left",
    )
    hash_expr = f"xxhash64({key}, bucket)"
    return with_columns(
        joined_df.filter("_active IS NULL OR _active > 0"),
        _slice=f"coalesce(if({passive}, _active + pmod({hash_expr}, _passive), pmod({hash_expr}, _active)), 0)",
    )


def _gathered(paired_df: DataFrame, columns: list[str], key: str) -> DataFrame:
    tiled_df = with_columns(
        paired_df,
        low_slice="least(_slice, _partner)",
        high_slice="greatest(_slice, _partner)",
    )
    tiled_df = tiled_df.select(*columns, "low_slice", "high_slice")
    return tiled_df.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, key)
