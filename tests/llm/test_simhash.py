import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from jobmill.llm.simhash import (
    SimHashConfig,
    to_bit_planes,
    drop_near_duplicates,
    compute_simhash,
    find_simhash_groups,
    find_within_radius,
)
from tests.comparison import collect_rows
from tests.llm.corpus import find_connected_components, documents, generate_text


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.mark.parametrize(
    "text", ["", " \t\x0b", "One", "a B", "a b c d", "É x\x1cy z  z z z z"]
)
def test_fingerprint_matches_reference_on_edge_cases(text):
    assert compute_simhash(text.encode(), 3) == reference_fingerprint(text)


def test_fingerprint_does_not_truncate_long_text():
    text = "same " * 66_000 + "other " * 67_000
    assert compute_simhash(text.encode(), 3) == compute_simhash(b"other other other", 3)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_hamming_distance_matches_popcount(radius):
    rng = random.Random(radius)
    base = rng.getrandbits(64)
    values = [
        base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(128)
    ]
    fingerprints = np.array(values, np.uint64)
    probes, blocks = np.divmod(np.arange(256), 2)
    matches, lanes = find_within_radius(
        to_bit_planes(fingerprints),
        fingerprints[probes],
        blocks,
        np.full(256, ~np.uint64(0)),
        radius,
    )
    expected = {
        (i, j)
        for i, a in enumerate(values)
        for j, b in enumerate(values)
        if (a ^ b).bit_count() <= radius
    }
    assert set(zip(probes[matches], 64 * blocks[matches] + lanes)) == expected


@pytest.mark.parametrize(
    ("radius", "key_bands"), [(0, 1), (0, 2), (1, 2), (2, 1), (2, 2), (2, 3), (3, 3)]
)
def test_fingerprints_within_radius_share_a_bucket_key(radius, key_bands):
    masks = SimHashConfig(radius=radius, key_bands=key_bands).key_masks()
    for flipped_bits in map(sum, combinations([1 << bit for bit in range(64)], radius)):
        assert not all(mask & flipped_bits for mask in masks)
    assert min(mask.bit_count() for mask in masks) >= key_bands * (
        64 // (radius + key_bands)
    )


def test_groups_match_brute_force_when_buckets_are_split(spark, workspace):
    texts = [
        f"{generate_text(i % 3, 300)} {generate_text(i, i % 7)}" for i in range(150)
    ]
    texts += [None, "", " ", "Two words", "two  WORDS", generate_text(9, 30_000)]
    fingerprints = [reference_fingerprint(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert sum(fingerprints[a] != fingerprints[b] for a, b in edges) > 100
    component_ids = find_connected_components(range(len(texts)), edges)

    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), (None, "all alone")]
    actual = find_simhash_groups(
        documents(spark, rows), workspace, SimHashConfig(slice_rows=4)
    )
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in collect_rows(actual.drop("text_key"))
    ]
    assert set(actual[:2]) == {
        (None, fingerprints[1], component_ids[1]),
        (None, reference_fingerprint("all alone"), None),
    }
    assert actual[2:] == [
        (i, fingerprints[i], component_ids[i]) for i in [0, *range(len(texts))]
    ]


def test_deduplication_keeps_one_row_per_group(spark, workspace):
    rows = [
        (5, "a b c"),
        (2, "A B C"),
        (2, "A B C"),
        (2, "a  b c"),
        (None, "a b c"),
        (7, None),
        (8, ""),
    ]
    docs_df = documents(
        spark, [*rows, (None, "x y"), (None, "x y"), (5, "something else")]
    )
    deduplicated_df = drop_near_duplicates(docs_df, workspace)
    assert deduplicated_df.columns == docs_df.columns
    actual = [
        (doc_id, text and text.lower().split())
        for doc_id, text in collect_rows(deduplicated_df, "doc_id", "text")
    ]
    assert actual == [
        (None, ["x", "y"]),
        (2, ["a", "b", "c"]),
        (5, ["something", "else"]),
        (7, None),
    ]


def test_empty_input_returns_no_groups(spark, workspace):
    assert find_simhash_groups(documents(spark, []), workspace).isEmpty()
