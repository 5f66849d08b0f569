"""A compression-based quality classifier using two Zstandard dictionaries.

One dictionary is trained on good text and one on bad. Text that compresses better with the good dictionary resembles
good text. The per-byte difference between the two compressed sizes is converted to a probability by Platt scaling,
fitted on labelled texts held out from dictionary training.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from heapq import nsmallest
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmill.llm.support.frames import text_key, text_or_empty
from jobmill.operators.relational import aggregate
from jobmill.storage.workspace import Workspace

# Compress in chunks, because back-references within a long text soon outweigh the dictionary.
CHUNK_BYTES = 512
# Short texts give noisy scores, so each is smoothed with a prior worth this many bytes of typical text.
PRIOR_BYTES = 100

_COMPRESSION_LEVEL = 3
_SEGMENT_BYTES, _MATCH_BYTES = 32, 6
_NEWTON_STEPS = 100
_PENALTY = 0.01


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Limits on the training data, which also bound how much is collected to the driver.

    At most `max_examples` labelled rows are sampled by id hash. Half of each class trains that class's dictionary,
    with up to `pieces_per_example` chunks per example, and the other half is used for calibration. Small dictionaries
    capture style instead of memorising specific passages.
    """

    max_examples: int = 20_000
    pieces_per_example: int = 4
    dictionary_bytes: int = 2048


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted model: two dictionaries, the median saving per byte, and logistic calibration coefficients."""

    good_dictionary: bytes
    bad_dictionary: bytes
    typical_saving: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def saved_bytes(self, text: Column) -> Column:
        """Return the total bytes saved by compressing non-null `text` with the good dictionary versus the bad one."""

        @F.arrow_udf("long")
        def compute_size_difference(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            good_size_fn = _make_compressed_size_fn(self.good_dictionary)
            bad_size_fn = _make_compressed_size_fn(self.bad_dictionary)
            for texts in batches:
                chunked_texts = (_split_into_chunks(text.as_py()) for text in texts)
                yield pa.array(
                    [
                        bad_size_fn(chunks) - good_size_fn(chunks)
                        for chunks in chunked_texts
                    ],
                    pa.int64(),
                )

        return compute_size_difference(text.cast("binary"))

    def saving(
        self, saved_bytes: Column | np.ndarray, length: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return the bytes saved per byte of text, smoothed towards `typical_saving`."""
        return (saved_bytes + self.typical_saving * PRIOR_BYTES) / (
            length + PRIOR_BYTES
        )

    def score(self) -> Column:
        """Return the probability that the `text` column is good quality. Null and empty texts score 0."""
        text = text_or_empty()
        saving = self.saving(self.saved_bytes(text), F.octet_length(text))
        return F.when(text == "", 0.0).otherwise(
            1 / (1 + F.exp(-self.intercept - self.slope * saving))
        )

    def keep_good(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least `threshold`, keeping all columns. Duplicate rows get the same score."""
        return documents.filter(self.score() >= threshold)


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    workspace: Workspace,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> CompressionClassifier:
    """Fit a classifier on `documents` `(doc_id, text)` and `labels` `(doc_id, quality)`, where quality is 0 or 1.

    Null ids, invalid or conflicting labels, and null or empty texts are excluded. Texts are deduplicated, and if an id
    has several texts, one is selected by hash. With no examples every non-empty text scores 0.5, and with only one
    class, that class is always predicted. Other columns are ignored.
    """
    valid_labels = aggregate(
        labels.filter("quality IN (0, 1)"), ["doc_id"], good="avg(quality)"
    ).filter("good IN (0, 1)")
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    texts = (
        documents.select("doc_id", "text")
        .filter("text != ''")
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    texts = workspace.stage(
        texts.select(
            "doc_id", text_key().alias("key"), F.col("good").cast("boolean"), "text"
        )
    )
    example_keys = workspace.stage(aggregate(texts, ["doc_id", "good"], key="min(key)"))
    examples = texts.join(F.broadcast(example_keys), ["doc_id", "key"], "semi")
    median_keys = dict(
        aggregate(
            example_keys, ["good"], middle="percentile_approx(key, 0.5)"
        ).collect()
    )
    is_calibration = F.col("key") > F.when(
        F.col("good"), median_keys.get(True, 0)
    ).otherwise(median_keys.get(False, 0))

    @F.arrow_udf("array<binary>")
    def sample_chunks(batch: pa.Array) -> pa.Array:
        sampled = [
            nsmallest(
                config.pieces_per_example, _split_into_chunks(text.as_py()), key=crc32
            )
            for text in batch
        ]
        return pa.array(sampled, pa.list_(pa.binary()))

    chunk = F.explode(sample_chunks(F.col("text").cast("binary")))
    chunks = examples.filter(~is_calibration).select("good", chunk).distinct().collect()
    classifier = CompressionClassifier(
        _train_dictionary(
            (bytes(chunk) for is_good, chunk in chunks if is_good),
            config.dictionary_bytes,
        ),
        _train_dictionary(
            (bytes(chunk) for is_good, chunk in chunks if not is_good),
            config.dictionary_bytes,
        ),
    )

    calibration_cols = (
        "key",
        "good",
        classifier.saved_bytes(F.col("text")),
        F.octet_length("text"),
    )
    calibration_rows = sorted(
        examples.filter(is_calibration).select(*calibration_cols).distinct().collect()
    )
    if not calibration_rows:
        classes = {is_good for is_good, _ in chunks}
        return replace(
            classifier, intercept=float((True in classes) - (False in classes))
        )
    _, is_good, saved_bytes, length = np.array(calibration_rows, float).T
    classifier = replace(
        classifier, typical_saving=float(np.median(saved_bytes / length))
    )
    slope, intercept = fit_platt_scaling(
        classifier.saving(saved_bytes, length), is_good == 1
    )
    return replace(classifier, slope=slope, intercept=intercept)


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve by maximum likelihood and return its slope and intercept.

    A weak L2 penalty keeps both finite. Label smoothing would too, but it lets very low-quality outliers far from the
    decision boundary flatten the curve.
    """
    mean = scores.mean()
    scale = max(scores.std(), 1e-6)
    design = np.column_stack([(scores - mean) / scale, np.ones(len(scores))])
    weights = np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + _PENALTY * candidate @ candidate / 2
        )

    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (probs - labels) + _PENALTY * weights
        step = np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design + _PENALTY * np.eye(2), gradient
        )
        if gradient @ step < 1e-9:
            return float(weights[0] / scale), float(
                weights[1] - weights[0] * mean / scale
            )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    raise RuntimeError(f"Platt scaling did not converge in {_NEWTON_STEPS} steps")


def _split_into_chunks(text: bytes) -> list[bytes]:
    """Split the text into near-equal chunks of at most `CHUNK_BYTES`."""
    count = len(text) // CHUNK_BYTES + 1
    return [
        text[start:stop]
        for start, stop in pairwise(
            len(text) * index // count for index in range(count + 1)
        )
    ]


def _train_dictionary(chunks: Iterable[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw samples if there are too few to train on.

    Lines are deduplicated across chunks, since boilerplate would otherwise fill the dictionary of either class.
    """
    seen, samples = set(), []
    for chunk in sorted(set(chunks), key=lambda chunk: (crc32(chunk), chunk)):
        lines = [line for line in chunk.splitlines(keepends=True) if line not in seen]
        seen.update(lines)
        samples.append(b"".join(lines))
    try:
        return zstandard.train_dictionary(
            size, samples, k=_SEGMENT_BYTES, d=_MATCH_BYTES, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _make_compressed_size_fn(dictionary: bytes) -> Callable[[list[bytes]], int]:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
    return lambda chunks: sum(map(len, map(compressor.compress, chunks)))
