"""Executor-side vector kernels for NN-descent. Cosine similarities are always computed in double precision."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from jobmill.llm.support.batches import rebatch_by_key
from jobmill.llm.support.tiles import TILE_KEYS

EDGE_SCHEMA = "node long, ball long, other long, other_ball long, cosine double"

_ROWS_PER_BATCH = 2048


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return the vectors as L2-normalized matrix rows. They must be finite, non-zero and of equal dimension."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (dimension, row indices, unit vectors) for each distinct vector dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        yield dim, rows, normalize_vectors(vectors.take(rows))


def paired_cosines(vectors: pa.Array, others: pa.Array) -> pa.Array:
    """Compute the row-wise cosine similarity between `vectors` and `others`."""
    cosines = np.empty(len(vectors))
    for _, rows, unit_vectors in group_by_dimension(vectors):
        cosines[rows] = np.einsum(
            "ij,ij->i", unit_vectors, normalize_vectors(others.take(rows))
        )
    return pa.array(cosines)


def unit_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the unit vectors by `root` within each batch, yielding one `value` per component index (`place`)."""
    for batch in batches:
        for dim, rows, unit_vectors in group_by_dimension(batch["vector"]):
            roots, root_indices = np.unique(
                batch["root"].to_numpy()[rows], return_inverse=True
            )
            sums = np.zeros((len(roots), dim))
            np.add.at(sums, root_indices, unit_vectors)
            component_indices = np.tile(np.arange(dim), len(roots))
            yield pa.record_batch(
                {
                    "root": np.repeat(roots, dim),
                    "place": component_indices,
                    "value": sums.ravel(),
                }
            )


def leaf_codes(
    vectors: pa.Array,
    centres: dict[int, np.ndarray],
    trees: int,
    depth: int,
    seed: list[int],
) -> pa.Array:
    """Compute each vector's leaf code in each random-projection tree.

    A code has `depth` bits, each indicating the vector's side of a random hyperplane through the centre.
    """
    codes = np.empty((len(vectors), trees), np.int64)
    for dim, rows, unit_vectors in group_by_dimension(vectors):
        hyperplanes = np.random.default_rng(seed).standard_normal((dim, trees * depth))
        sign_bits = (unit_vectors - centres.get(dim, 0)) @ hyperplanes > 0
        codes[rows] = sign_bits.reshape(-1, trees, depth) @ (1 << np.arange(depth))
    return pa.ListArray.from_arrays(
        np.arange(0, codes.size + 1, trees, np.int32), codes.ravel()
    )


def tight_edges(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield edges `(a, b)` from each node to the first in its tile with cosine >= `min_cosine`, skipping self-loops."""
    for tile, cosines in _compute_tile_cosines(batches):
        first_matches = np.argmax(cosines >= min_cosine, axis=1)
        rows = np.flatnonzero(first_matches != np.arange(len(tile)))
        if len(rows):
            yield pa.record_batch(
                {
                    "a": tile["node"].take(rows),
                    "b": tile["node"].take(first_matches[rows]),
                }
            )


def neighbour_lists(
    batches: Iterator[pa.RecordBatch], neighbours: int, threshold: float, floor: float
) -> Iterator[pa.RecordBatch]:
    """Yield `EDGE_SCHEMA` rows linking each node to its k nearest neighbours within its tile.

    Neighbours must have a different `ball` and a cosine similarity of at least `floor`. For each node, k starts at
    `neighbours` and doubles until it exceeds the number of links at or above `threshold`, capped at the tile size.
    """
    for tile, cosines in _compute_tile_cosines(batches):
        nodes = tile["node"].to_numpy()
        balls = tile["ball"].to_numpy()
        cosines[balls[:, None] == balls] = -np.inf
        rows = np.flatnonzero(cosines.max(axis=1) >= floor)
        if not len(rows):
            continue
        cosines = cosines[rows]
        link_counts = np.count_nonzero(cosines >= threshold, axis=1)
        k_per_node = np.minimum(
            neighbours << np.frexp(link_counts // neighbours)[1], len(tile)
        )
        cutoffs = np.maximum(
            np.sort(cosines, axis=1)[np.arange(len(rows)), -k_per_node], floor
        )
        src, dst = np.nonzero(cosines >= cutoffs[:, None])
        endpoints = {
            "node": nodes[rows[src]],
            "ball": balls[rows[src]],
            "other": nodes[dst],
            "other_ball": balls[dst],
        }
        yield pa.record_batch(endpoints | {"cosine": cosines[src, dst]})


def count_exact_links(
    batches: Iterator[pa.RecordBatch], probes: pa.Table, threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each probe, count by brute force the partition's nodes with a different `ball` and cosine >= `threshold`."""
    probe_balls = probes["ball"].to_numpy()
    probes_by_dim = {
        dim: group
        for dim, *group in group_by_dimension(probes["vector"].combine_chunks())
    }
    counts = np.zeros(len(probes), np.int64)
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            block = batch.slice(offset, _ROWS_PER_BATCH)
            for dim, rows, unit_vectors in group_by_dimension(block["vector"]):
                if dim in probes_by_dim:
                    probe_rows, probe_vectors = probes_by_dim[dim]
                    in_other_ball = (
                        probe_balls[probe_rows, None] != block["ball"].to_numpy()[rows]
                    )
                    counts[probe_rows] += np.count_nonzero(
                        in_other_ball & (probe_vectors @ unit_vectors.T >= threshold),
                        axis=1,
                    )
    linked_rows = np.flatnonzero(counts)
    yield pa.record_batch(
        {"node": probes["node"].to_numpy()[linked_rows], "links": counts[linked_rows]}
    )


def _compute_tile_cosines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch, bounds in rebatch_by_key(batches, TILE_KEYS):
        for start, stop in pairwise(bounds.tolist()):
            if stop - start > 1:
                tile = batch.slice(start, stop - start)
                unit_vectors = normalize_vectors(tile["vector"])
                yield tile, unit_vectors @ unit_vectors.T
