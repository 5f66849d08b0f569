import random
from collections import defaultdict
from itertools import accumulate, combinations, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmill.llm.support.batches import iter_text_slices, rebatch_by_key
from jobmill.llm.support.components import connected_components
from jobmill.llm.support.frames import with_running_totals
from jobmill.llm.support.tiles import TILE_KEYS, assign_all_pairs_tiles
from jobmill.llm.support.words import WORD_PATTERN, Words
from jobmill.session import create_small_df
from tests.comparison import collect_rows
from tests.llm.corpus import find_connected_components


@settings(deadline=None)
@given(
    st.lists(st.text("abZ09 _.\néÉß’—漢字か𝒳😀", max_size=40), min_size=2, max_size=6)
)
def test_word_splitting_matches_regex(texts):
    texts = pa.array(texts).slice(1)
    words = Words.of(texts)
    strings = words.strings().to_pylist()
    expected = [WORD_PATTERN.findall(text) for text in pc.utf8_lower(texts).to_pylist()]
    assert [strings[start:stop] for start, stop in pairwise(words.bounds)] == expected
    assert (
        len(set(zip(strings, words.hashes())))
        == len(set(strings))
        == len(set(words.hashes()))
    )


def test_word_hashing_does_not_truncate_long_words():
    first, second, third = Words.of(
        pa.array(["x" * 100_000 + suffix for suffix in "aba"])
    ).hashes()
    assert first == third != second


def test_text_slices_preserve_whole_rows():
    batch = pa.record_batch({"text": ["a" * 30, "", "b", "c" * 9, "d"]})
    slices = list(iter_text_slices([batch, batch.slice(0, 0)], 10))
    assert len(slices) > 1
    assert pa.concat_batches(slices) == batch


def test_rebatch_merges_key_groups_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2, 3], [3])
    ]
    rebatched = rebatch_by_key(batches, ["key"])
    groups = [
        batch["key"][start:stop].to_pylist()
        for batch, bounds in rebatched
        for start, stop in pairwise(bounds)
    ]
    assert groups == [[1, 1, 1], [2], [3, 3]]


def test_connected_components_of_shuffled_chain_and_star_graphs(spark, workspace):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(100, 160)),
        (700, 700),
        (100, 500),
    ]
    expected = find_connected_components(
        [node for edge in edges for node in edge], edges
    )
    components_df = connected_components(
        create_small_df(spark, edges, "a long, b long"), workspace
    )
    assert collect_rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_running_totals_continue_across_range_partitions(spark, workspace, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    input_df = spark.range(300).selectExpr(
        "if(id % 10 = 0, 'rare', NULL) AS kind", "id", "id % 7 AS amount"
    )
    totals_df = with_running_totals(
        input_df, ["kind"], ["id"], "amount", workspace
    ).filter("kind IS NULL")
    ids = [i for i in range(300) if i % 10]
    prefix_sums = accumulate((i % 7 for i in ids), initial=0)
    assert collect_rows(totals_df, "id", "rows_before", "sum_before") == list(
        zip(ids, range(270), prefix_sums)
    )


def test_tiles_are_bounded_and_cover_all_non_passive_pairs(spark, workspace):
    input_df = spark.range(120).selectExpr("id", "if(id < 110, 1L, 2L) AS bucket")
    tiles = defaultdict(list)
    for *tile_key, row_id in collect_rows(
        assign_all_pairs_tiles(input_df, "id", 10, workspace, passive="id < 50"),
        *TILE_KEYS,
        "id",
    ):
        tiles[tuple(tile_key)].append(row_id)
    covered_pairs = {
        pair for row_ids in tiles.values() for pair in combinations(row_ids, 2)
    }
    assert covered_pairs >= {
        (a, b)
        for a, b in combinations(range(120), 2)
        if b >= 50 and (a < 110) == (b < 110)
    }
    assert max(map(len, tiles.values())) < 40
