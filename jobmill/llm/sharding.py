"""Size-balanced sharding by minimax contiguous partitioning, using only DataFrame operations.

Identical texts form a group that is never split. Groups are sorted by digest and partitioned into contiguous ranges
that minimise the byte size of the largest shard. The shard capacity is found by binary search, with a greedy fill as
the feasibility check. A group that exceeds the capacity gets its own shard, so that one heavily duplicated text does
not raise the capacity of all other shards and leave the last ones empty.
"""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmill.functions.identifiers import quoted
from jobmill.llm.support.frames import create_literal_df, with_running_totals
from jobmill.operators.relational import aggregate
from jobmill.storage.sinks import write_table
from jobmill.storage.workspace import Workspace

PAGE_ROWS = 256


@dataclass(frozen=True)
class ShardBoundaries:
    """The byte size of the largest shard, and the cumulative row count at the end of each shard."""

    capacity: int
    rows_through: list[int]


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    workspace: Workspace,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32`, `shard` and `slot` (a consecutive index within the shard) for each row.

    `size` is the full text's UTF-8 byte length plus one. Null texts have size 1 and a null checksum, and are grouped
    separately from empty strings. Duplicate rows each get a slot; within a group, slots are ordered by id, nulls
    first. Trailing shards may be empty if there are only a few groups per shard. Columns other than `doc_id` and
    `text` are ignored, and empty input produces empty output. `page_rows` does not affect the result.
    """
    assignments = _compute_shard_slots(
        documents.select("doc_id", "text", F.expr("crc32(text) AS tag")),
        num_shards,
        workspace,
        page_rows,
    )
    return assignments.selectExpr(
        "doc_id", "size", "tag AS text_crc32", "shard", "slot"
    )


def with_shards(
    documents: DataFrame, num_shards: int, workspace: Workspace
) -> DataFrame:
    """Add `shard` and `slot` to every row as in `assign_shards`, replacing any existing columns with those names."""
    documents = documents.drop("shard", "slot")
    metadata_json = F.to_json(
        F.struct(*(quoted(name) for name in documents.columns if name != "text"))
    )
    row_key = F.struct(
        F.xxhash64("text").alias("text"), F.xxhash64(metadata_json).alias("others")
    ).alias("tag")
    assignments = _compute_shard_slots(
        documents.select("doc_id", "text", row_key), num_shards, workspace, PAGE_ROWS
    )
    distinct_rows = documents.select(
        row_key, F.struct("*").alias("row")
    ).dropDuplicates(["tag"])
    return distinct_rows.join(assignments, "tag").select("row.*", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of `with_shards` partitioned by shard, with each shard's files in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_table(sorted_df, path, ["shard"])


def find_minimax_boundaries(groups: DataFrame, num_shards: int) -> ShardBoundaries:
    """Partition materialised, contiguous groups `(page, start, end, rows_through)` into `num_shards` ranges.

    The search only needs the `num_shards` largest groups, since no others can exceed the capacity, and the group
    boundaries near each split point. Groups that have not been collected are treated as splittable at any byte, which
    gives a lower bound on the capacity. Each iteration collects the pages that contain the current split points, at
    most one per shard, and repeats the search. Once every split point is a group boundary, the capacity is both
    feasible and minimal.
    """
    total_bytes, max_group_bytes, total_rows = groups.selectExpr(
        "max(end)", "max(end - start)", "max(rows_through)"
    ).first()
    if total_bytes is None:
        return ShardBoundaries(0, [0] * num_shards)
    row_count_by_offset = {0: 0, total_bytes: total_rows}
    collected_ranges: list[tuple[int, int]] = []

    def find_greedy_splits(capacity: int) -> list[int]:
        splits = [0]
        for _ in range(num_shards):
            shard_end = min(splits[-1] + capacity, total_bytes)
            index = bisect_right(collected_ranges, (shard_end, total_bytes)) - 1
            if index >= 0 and shard_end < collected_ranges[index][1]:
                start, end = collected_ranges[index]
                shard_end = start if start > splits[-1] else end
            splits.append(shard_end)
        return splits

    capacities = range(1, total_bytes + 1)
    groups_to_collect = groups.orderBy(F.expr("end - start").desc(), "start").limit(
        num_shards
    )
    while True:
        for group in groups_to_collect.collect():
            collected_ranges.append((group.start, group.end))
            row_count_by_offset |= {
                group.start: group.rows_before,
                group.end: group.rows_through,
            }
        collected_ranges.sort()
        splits = find_greedy_splits(
            capacities[
                bisect_left(
                    capacities,
                    total_bytes,
                    key=lambda capacity: find_greedy_splits(capacity)[-1],
                )
            ]
        )
        unresolved_splits = sorted(set(splits) - row_count_by_offset.keys())
        if not unresolved_splits:
            return ShardBoundaries(
                max(end - start for start, end in pairwise(splits)),
                [row_count_by_offset[split] for split in splits[1:]],
            )
        groups_to_collect = _select_pages_containing(
            groups, unresolved_splits, -(-total_bytes // num_shards)
        )


def _select_pages_containing(
    groups: DataFrame, offsets: list[int], bin_size: int
) -> DataFrame:
    """Return all groups in the pages that contain the byte offsets, using a range join binned by `bin_size` bytes."""
    offsets_df = create_literal_df(
        groups.sparkSession,
        [(offset, offset // bin_size) for offset in offsets],
        "position long, stretch long",
    )
    binned_groups = groups.withColumn(
        "stretch",
        F.expr(f"explode(sequence(start div {bin_size}, (end - 1) div {bin_size}))"),
    )
    matched_groups = binned_groups.join(F.broadcast(offsets_df), "stretch").filter(
        "start <= position AND position < end"
    )
    return groups.join(F.broadcast(matched_groups.select("page")), "page", "semi")


def _compute_shard_slots(
    documents: DataFrame, num_shards: int, workspace: Workspace, page_rows: int
) -> DataFrame:
    """Return `(doc_id, tag, size, shard, slot)` for each input row `(doc_id, text, tag)`."""
    if num_shards < 1:
        raise ValueError("Need at least one shard")
    document_sizes = documents.selectExpr(
        "doc_id",
        "tag",
        "unhex(sha2(text, 256)) AS digest",
        "coalesce(octet_length(text), 0) + 1L AS size",
    )
    document_offsets = with_running_totals(
        workspace.stage(document_sizes),
        [],
        ["digest", "doc_id", "tag"],
        "size",
        workspace,
    )
    document_offsets = workspace.stage(document_offsets)
    groups = aggregate(
        document_offsets,
        ["digest"],
        start="min(sum_before)",
        end="max(sum_before + size)",
        rows_before="min(rows_before)",
        rows_through="max(rows_before) + 1",
    )
    paged_groups = groups.drop("digest").withColumn(
        "page", F.expr(f"rows_before div {page_rows}")
    )
    shard_ends = find_minimax_boundaries(
        workspace.stage(paged_groups), num_shards
    ).rows_through

    # Binning by row number turns the shard range lookup into an equi-join against at most 2 rows per shard.
    bin_size = shard_ends[-1] // num_shards + 1
    shard_ranges = [
        (bin_id, shard, start, end)
        for shard, (start, end) in enumerate(zip([0, *shard_ends], shard_ends))
        for bin_id in range(start // bin_size, (end - 1) // bin_size + 1)
    ]
    shard_ranges = create_literal_df(
        documents.sparkSession,
        shard_ranges,
        "stretch long, shard int, first long, end long",
    )
    candidates = document_offsets.withColumn(
        "stretch", F.expr(f"rows_before div {bin_size}")
    ).join(F.broadcast(shard_ranges), "stretch")
    return candidates.filter("first <= rows_before AND rows_before < end").selectExpr(
        "doc_id", "tag", "size", "shard", "rows_before - first AS slot"
    )
