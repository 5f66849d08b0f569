"""Arrow and NumPy helpers that keep the memory usage of a Python task bounded."""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

SLICE_BYTES = 2 * 2**20


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definitions, so executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `slice_bytes` of `text`, which must be non-null."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(find_run_bounds(cumulative_bytes // slice_bytes)):
            yield batch.slice(start, stop - start)


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the exclusive end of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer `keys` so that no key spans batches. Yield each batch with its run bounds."""
    pending_run = None
    for batch in filter(len, batches):
        batch = (
            batch if pending_run is None else pa.concat_batches([pending_run, batch])
        )
        bounds = find_run_bounds(*(batch[key].to_numpy() for key in keys))
        pending_run = batch.slice(bounds[-2])
        if len(bounds) > 2:
            yield batch.slice(0, bounds[-2]), bounds[:-1]
    if pending_run is not None:
        yield pending_run, np.array([0, len(pending_run)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index i repeated `counts[i]` times, and the matching offsets from 0 to `counts[i] - 1`."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]
