"""Near-duplicate detection using SimHash and bit-sliced Hamming distance.

Identical fingerprints are deduplicated first, so exact duplicates add no comparisons. Two fingerprints within the
Hamming radius agree in at least k of radius + k bands (Manku, Jain and Das Sarma, 2007), so comparing only those that
share k bands produces no false negatives. The comparison operates on bit planes: one machine word holds the same bit
of 64 fingerprints, so each operation updates 64 distances.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmill.llm.support.batches import find_run_bounds, expand_counts, rebatch_by_key
from jobmill.llm.support.components import connected_components, union_pairs
from jobmill.llm.support.frames import join_by_document, text_key, text_or_empty
from jobmill.llm.support.tiles import TILE_KEYS, assign_all_pairs_tiles
from jobmill.operators.relational import aggregate, lookup_join
from jobmill.storage.workspace import Workspace

HASH_SEED = 42
BITS = 64

_SHINGLES_PER_BATCH = 65_535
_BLOCKS_PER_BATCH = 32_768
_PLANES_BETWEEN_CHECKS = 8
_ALL_LANES = ~np.uint64(0)


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Fingerprints of `shingle_words`-word shingles match at a Hamming distance of at most `radius`.

    The other settings only affect performance. Each fingerprint gets one bucket key per combination of `key_bands`
    bands. The defaults give six 32-bit keys, so unrelated texts rarely share a bucket until there are billions of
    them. `slice_rows` controls how finely a skewed bucket is split across tasks.
    """

    shingle_words: int = 3
    radius: int = 2
    key_bands: int = 2
    slice_rows: int = 16_384

    def __post_init__(self):
        if (
            min(self.shingle_words, self.key_bands) < 1
            or not 0 <= self.radius <= BITS - self.key_bands
        ):
            raise ValueError(
                f"Need a word per shingle, a band per key, and a radius from 0 to {BITS} - key_bands"
            )

    def key_masks(self) -> list[int]:
        """Return the bit mask of each bucket key. For any `radius` differing bits, at least one mask excludes them all."""
        num_bands = self.radius + self.key_bands
        band_bounds = (1 << BITS * band // num_bands for band in range(num_bands + 1))
        return list(
            map(
                sum,
                combinations(
                    (high - low for low, high in pairwise(band_bounds)), self.key_bands
                ),
            )
        )


def find_simhash_groups(
    documents: DataFrame, workspace: Workspace, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, `text_key`, `fingerprint` (signed) and `component_id` for each row.

    `component_id` is the smallest id in the row's connected component of near-duplicates. Null and empty texts have
    fingerprint zero and are matched like any other. Texts are never truncated, and duplicate rows are preserved. Rows
    with null ids are matched too; `component_id` is null only if every id in the component is null. Columns other than
    `doc_id` and `text` are ignored, and empty input produces empty output.
    """
    return _assign_components(documents, workspace, config).drop("root")


def drop_near_duplicates(
    documents: DataFrame, workspace: Workspace, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each `find_simhash_groups` group, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    components = _assign_components(documents, workspace, config)
    document_counts = workspace.stage(
        aggregate(
            components, ["root", "component_id", "doc_id", "text_key"], rows="count(*)"
        )
    )
    candidates = document_counts.filter("doc_id <=> component_id")
    tie_breakers = aggregate(
        candidates, ["root"], winning_text="min(text_key)", finalists="count(*)"
    ).filter("finalists > 1")
    keep_flags = lookup_join(document_counts, tie_breakers, ["root"]).selectExpr(
        "doc_id",
        "text_key",
        "rows",
        "doc_id <=> component_id AND text_key = coalesce(winning_text, text_key) AS stays",
    )
    duplicate_keys = workspace.stage(keep_flags.filter("NOT stays OR rows > 1"))

    unique_documents = join_by_document(documents, duplicate_keys, "anti")
    keys_to_deduplicate = duplicate_keys.filter("stays")
    if keys_to_deduplicate.isEmpty():
        return unique_documents
    return unique_documents.union(
        join_by_document(documents, keys_to_deduplicate, "semi").transform(
            _deduplicate_by_id_and_text
        )
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned SimHash of UTF-8 text. A bit is set if more than half of the shingles' XXH64 hashes set it.

    Lower-casing and whitespace splitting are ASCII-only. A text shorter than `shingle_words` words forms one shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    num_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(BITS, np.int64)
    for _ in range(0, num_shingles, _SHINGLES_PER_BATCH):
        bit_counts += _unpack_bits(
            np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
        ).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"), "little"
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: lane i of `planes[p, b]` is bit p of fingerprint 64 * b + i."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    return np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view(np.uint64)


def find_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the lanes of its block set in `lane_masks`. Return each match's probe index and lane.

    A block's 64 Hamming distances are held in bit-sliced counters, one word per counter bit. The counters are biased
    to overflow exactly when the distance exceeds `radius`, and a block is pruned once all its lanes have overflowed.
    """
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counter_bits = [
        np.full_like(lane_masks, _ALL_LANES if bias >> bit & 1 else 0)
        for bit in range(counter_width)
    ]
    probe_indices = np.arange(len(probes))

    def compute_diff_mask(plane: int) -> np.ndarray:
        return (
            planes[plane][blocks]
            ^ (probes >> np.uint64(plane) & np.uint64(1)) * _ALL_LANES
        )

    for first_plane in range(0, BITS, _PLANES_BETWEEN_CHECKS):
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            # Use a carry-save adder to accumulate two planes at once.
            diff_a = compute_diff_mask(plane)
            diff_b = compute_diff_mask(plane + 1)
            partial_sum = counter_bits[0] ^ diff_a
            counter_bits[0], carry = (
                partial_sum ^ diff_b,
                counter_bits[0] & diff_a | partial_sum & diff_b,
            )
            for bit in range(1, counter_width):
                counter_bits[bit], carry = (
                    counter_bits[bit] ^ carry,
                    counter_bits[bit] & carry,
                )
            lane_masks = lane_masks & ~carry
        active_indices = np.flatnonzero(lane_masks)
        probe_indices, probes, blocks, lane_masks, *counter_bits = (
            values[active_indices]
            for values in (probe_indices, probes, blocks, lane_masks, *counter_bits)
        )
    matches, matching_lanes = np.nonzero(_unpack_bits(lane_masks))
    return probe_indices[matches], matching_lanes


def _assign_components(
    documents: DataFrame, workspace: Workspace, config: SimHashConfig
) -> DataFrame:
    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = (
            compute_simhash(text.as_py(), config.shingle_words) for text in texts
        )
        return pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))

    fingerprint_col = simhash_udf(text_or_empty().cast("binary")).alias("fingerprint")
    document_fingerprints = workspace.stage(
        documents.select("doc_id", text_key().alias("text_key"), fingerprint_col)
    )
    distinct_fingerprints = workspace.stage(
        aggregate(document_fingerprints, ["fingerprint"], first_id="min(doc_id)")
    )

    tiles = assign_all_pairs_tiles(
        _explode_bucket_keys(distinct_fingerprints, config.key_masks()),
        "fingerprint",
        config.slice_rows,
        workspace,
    )
    edges = tiles.mapInArrow(
        partial(_find_spanning_edges, radius=config.radius), "a long, b long"
    )
    roots = connected_components(edges, workspace).withColumnRenamed(
        "node", "fingerprint"
    )

    fingerprint_roots = lookup_join(
        distinct_fingerprints, roots, ["fingerprint"]
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    components = lookup_join(
        fingerprint_roots,
        aggregate(fingerprint_roots, ["root"], component_id="min(first_id)"),
        ["root"],
    ).drop("first_id")
    return lookup_join(document_fingerprints, components, ["fingerprint"])


def _explode_bucket_keys(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Emit one row per fingerprint and bucket key, with a `rotated` copy so bits outside the key are compared first.

    Keys whose hashes collide share a bucket, which adds comparisons but does not change the matches.
    """
    bucket_exprs = []
    for mask_index, mask in enumerate(masks):
        lowest_unset_bit = (~mask & mask + 1).bit_length() - 1
        rotated_expr = f"shiftrightunsigned(fingerprint, {lowest_unset_bit}) | shiftleft(fingerprint, {BITS - lowest_unset_bit})"
        key_expr = f"fingerprint & {np.uint64(mask).astype(np.int64)}L"
        bucket_exprs.append(
            f"(xxhash64({mask_index}, {key_expr}) AS bucket, {rotated_expr} AS rotated)"
        )
    return fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(bucket_exprs)}))"
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare each fingerprint with the subsequent ones in its tile, and emit at most one edge per fingerprint."""
    for batch, tile_bounds in rebatch_by_key(batches, TILE_KEYS):
        rotated_fingerprints = batch["rotated"].to_numpy().view(np.uint64)
        planes = to_bit_planes(rotated_fingerprints)
        row_indices = np.arange(len(rotated_fingerprints))
        first_candidates = row_indices + 1
        last_candidates = np.repeat(tile_bounds[1:] - 1, np.diff(tile_bounds))
        block_counts = np.where(
            first_candidates <= last_candidates,
            last_candidates // BITS - first_candidates // BITS + 1,
            0,
        )

        roots = row_indices.copy()
        for start, stop in pairwise(
            find_run_bounds(np.cumsum(block_counts) // _BLOCKS_PER_BATCH)
        ):
            probe_indices, block_offsets = expand_counts(block_counts[start:stop])
            probe_indices += start
            blocks = first_candidates[probe_indices] // BITS + block_offsets
            skipped_low_lanes = np.maximum(
                first_candidates[probe_indices] - BITS * blocks, 0
            ).astype(np.uint64)
            skipped_high_lanes = np.maximum(
                BITS * blocks + BITS - 1 - last_candidates[probe_indices], 0
            ).astype(np.uint64)
            lane_masks = (
                _ALL_LANES << skipped_low_lanes & _ALL_LANES >> skipped_high_lanes
            )
            matches, lanes = find_within_radius(
                planes, rotated_fingerprints[probe_indices], blocks, lane_masks, radius
            )
            union_pairs(roots, probe_indices[matches], BITS * blocks[matches] + lanes)

        non_root_indices = np.flatnonzero(roots != row_indices)
        yield pa.record_batch(
            {
                "a": batch["fingerprint"].take(non_root_indices),
                "b": batch["fingerprint"].take(roots[non_root_indices]),
            }
        )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _deduplicate_by_id_and_text(documents: DataFrame) -> DataFrame:
    keyed_rows = documents.select(
        "doc_id", text_key().alias("text_key"), F.struct("*").alias("row")
    )
    return keyed_rows.dropDuplicates(["doc_id", "text_key"]).select("row.*")
