import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from zlib import crc32

import pytest

from jobmill.llm.sharding import (
    assign_shards,
    find_minimax_boundaries,
    with_shards,
    write_shards,
)
from jobmill.session import create_small_df
from tests.comparison import collect_rows
from tests.llm.corpus import documents, generate_text, uses_python_worker


def reference_min_capacity(sizes, num_shards):
    @cache
    def find_min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:split]), find_min_capacity(split, remaining_shards - 1))
            for split in range(start, len(sizes) + 1)
        )

    return find_min_capacity(0, num_shards)


def make_pages_df(spark, sizes):
    bounds = pairwise(accumulate(sizes, initial=0))
    rows = [(i // 4, start, end, i, i + 1) for i, (start, end) in enumerate(bounds)]
    return create_small_df(
        spark,
        rows,
        "page long, start long, end long, rows_before long, rows_through long",
    )


@pytest.mark.parametrize(
    "sizes",
    [
        [1] * 20,
        [7],
        [3, 3, 900, 3, 3, 3],
        [random.Random(seed).randrange(1, 9) ** 3 for seed in range(70)],
    ],
    ids=["even", "one group", "one huge group", "uneven"],
)
def test_boundaries_minimise_shard_capacity(spark, sizes):
    offsets = list(accumulate(sizes, initial=0))
    boundaries = find_minimax_boundaries(make_pages_df(spark, sizes), 5)
    assert boundaries.capacity == reference_min_capacity(sizes, 5)
    assert boundaries.rows_through[-1] == len(sizes)
    assert (
        max(
            offsets[stop] - offsets[start]
            for start, stop in pairwise([0, *boundaries.rows_through])
        )
        == boundaries.capacity
    )


@pytest.mark.parametrize(
    ("sizes", "shard_sizes"),
    [
        ([1] * 20 + [50] + [1] * 60, [20, 50, 20, 20, 20]),
        ([70, 40] + [2] * 15, [70, 40, 10, 10, 10]),
        ([5, 900, 1, 1, 7], [5, 900, 1, 1, 7]),
    ],
    ids=["one hot group", "two hot groups", "as many groups as shards"],
)
def test_skewed_groups_leave_remaining_shards_balanced(spark, sizes, shard_sizes):
    boundaries = find_minimax_boundaries(make_pages_df(spark, sizes), 5)
    assert [
        sum(sizes[start:stop])
        for start, stop in pairwise([0, *boundaries.rows_through])
    ] == shard_sizes
    assert boundaries.capacity == reference_min_capacity(sizes, 5)


def test_identical_texts_share_a_shard_and_slots_are_contiguous(
    spark, workspace, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(i, generate_text(i, 200)) for i in range(80)] + [
        (i, "é") for i in range(100, 140)
    ]
    rows += [
        (200, None),
        (201, None),
        (202, ""),
        (None, "é"),
        rows[0],
        (203, generate_text(1, 3000)),
    ]
    assignments_df = assign_shards(documents(spark, rows), 4, workspace)
    assert not uses_python_worker(assignments_df)
    actual = collect_rows(assignments_df)
    encoded = [
        (doc_id, None if text is None else text.encode()) for doc_id, text in rows
    ]
    assert Counter(row[:3] for row in actual) == Counter(
        (doc_id, 1, None) if text is None else (doc_id, len(text) + 1, crc32(text))
        for doc_id, text in encoded
    )

    slots_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    size_by_checksum = Counter()
    for _, size, checksum, shard, slot in sorted(actual, key=lambda row: row[3:]):
        slots_by_shard[shard].append(slot)
        shards_by_checksum[checksum].add(shard)
        size_by_checksum[checksum] += size
    assert sorted(slots_by_shard) == [0, 1, 2, 3]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())
    max_shard_size = max(
        sum(row[1] for row in actual if row[3] == shard) for shard in slots_by_shard
    )
    assert max_shard_size == reference_min_capacity(list(size_by_checksum.values()), 4)


def test_write_shards_preserves_rows_and_columns(spark, workspace):
    docs_df = documents(
        spark,
        [
            (1, "a", "en"),
            (1, "a", "en"),
            (1, "a", None, "en"),
            (None, None),
            (2, "b" * 9),
        ],
    )
    written_df = write_shards(with_shards(docs_df, 2, workspace), workspace / "shards")
    assert collect_rows(written_df.drop("shard", "slot")) == collect_rows(
        docs_df.drop("shard")
    )
    assert len(set(collect_rows(written_df, "shard", "slot"))) == 5


def test_empty_input_returns_no_rows(spark, workspace):
    assert assign_shards(documents(spark, []), 16, workspace).isEmpty()
