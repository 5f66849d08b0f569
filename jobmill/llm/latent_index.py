"""Latent semantic indexing for retrieving corpus passages that are similar to a set of items.

Texts are split into overlapping passages and represented as hashed TF-IDF vectors. A randomised singular value
decomposition (Halko, Martinsson and Tropp, 2011) of the passage-term matrix produces a low-rank latent space. The
matrix stays distributed on the executors, which multiply it by a tall-and-skinny basis matrix. The search cost per
passage and item is then independent of the vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmill.llm.support.batches import expand_counts, iter_text_slices
from jobmill.llm.support.frames import uniform
from jobmill.llm.support.words import Words
from jobmill.storage.workspace import Workspace

NUM_HASHED_TERMS = 2**18
# Zero-weight sentinel that pads short passages and replaces duplicate terms.
NO_TERM = NUM_HASHED_TERMS

_OVERSAMPLING = 16
_PASSAGES_PER_BATCH = 256
_TERMS_PER_STRIPE = 16


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for passage splitting, index fitting and candidate retrieval.

    Passages are `passage_words` words long and overlap by half. Frequency counts and search use every passage. The
    latent space is fitted on all item passages plus a hash-based document sample of about `fitted_passages` passages,
    whose total weight is `corpus_weight` times that of the items. `min_cosine` is the threshold for an item that fills
    a passage; shorter items cannot score as high, so their threshold is scaled down accordingly.
    """

    passage_words: int = 48
    rank: int = 256
    power_iterations: int = 1
    fitted_passages: int = 20_000
    corpus_weight: float = 0.25
    min_cosine: float = 0.33
    seed: int = 0


@dataclass(frozen=True)
class Passages:
    """Parallel arrays of each passage's source text index, starting word offset and distinct terms."""

    text: np.ndarray
    start: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, bounds: np.ndarray, hashes: np.ndarray, width: int) -> "Passages":
        """Split texts into passages covering every word. `bounds` holds the offsets delimiting texts in `hashes`."""
        lengths = np.diff(bounds)
        stride = max(width // 2, 1)
        text_indices, passage_indices = expand_counts(
            np.where(lengths > 0, 1 - np.minimum(width - lengths, 0) // stride, 0)
        )
        starts = passage_indices * stride
        padded_terms = np.pad((hashes % NUM_HASHED_TERMS).astype(np.int32), (0, width))
        terms = np.lib.stride_tricks.sliding_window_view(padded_terms, width)[
            bounds[text_indices] + starts
        ]
        terms[np.arange(width) >= (lengths[text_indices] - starts)[:, None]] = NO_TERM
        terms.sort(axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = NO_TERM
        return cls(text_indices, starts, terms)

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "Passages":
        words = Words.of(texts)
        return cls.of(words.bounds, words.hashes(), width)


@dataclass(frozen=True)
class TermWeights:
    """Per-term IDF weights and the number of corpus `passages` they were computed from. Term frequency is binary."""

    idf: np.ndarray
    passages: int

    def norms(self, terms: np.ndarray) -> np.ndarray:
        weights = self.idf.take(terms)
        return np.sqrt(np.einsum("ij,ij->i", weights, weights))


@dataclass(frozen=True)
class LatentIndex:
    """A search index of items projected into the latent space.

    `slots` maps each term to its row in `loadings`; the last row is all zeros and is used for out-of-vocabulary terms.
    For each item passage, `probes` holds its query vector, `owners` its item index, `starts` its starting word offset
    and `bars` its cosine similarity threshold.
    """

    weights: TermWeights
    slots: np.ndarray
    loadings: np.ndarray
    probes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    bars: np.ndarray

    def search(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield the passage index, probe index and cosine similarity of each candidate pair."""
        norms = self.weights.norms(passages.terms)
        slots = np.sort(self.slots.take(passages.terms), axis=1)
        for offset in range(0, len(slots), _PASSAGES_PER_BATCH):
            batch_slice = slice(offset, offset + _PASSAGES_PER_BATCH)
            cosines = (
                _sum_rows_by_slot(self.loadings, slots[batch_slice])
                / norms[batch_slice, None]
            ) @ self.probes.T
            row_indices, probe_indices = np.divmod(
                np.flatnonzero(cosines >= self.bars), len(self.bars)
            )
            yield from zip(
                (offset + row_indices).tolist(),
                probe_indices.tolist(),
                cosines[row_indices, probe_indices].tolist(),
            )


def compute_term_weights(
    texts_df: DataFrame, retrieval: RetrievalConfig
) -> TermWeights:
    """Compute IDF over all passages of the non-null `text` column, collecting only one count per hashed term."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_HASHED_TERMS + 1, np.int64)
        num_passages = 0
        for batch in iter_text_slices(batches):
            terms = Passages.of_texts(batch["text"], retrieval.passage_words).terms
            counts += np.bincount(terms.ravel(), minlength=NUM_HASHED_TERMS + 1)
            num_passages += len(terms)
        counts[NO_TERM] = num_passages
        observed_terms = np.flatnonzero(counts)
        yield pa.record_batch({"term": observed_terms, "count": counts[observed_terms]})

    term_counts_df = (
        texts_df.select("text")
        .mapInArrow(count_terms, "term long, count long")
        .groupBy("term")
        .sum("count")
    )
    terms, term_counts = (
        column.to_numpy() for column in term_counts_df.toArrow().columns
    )
    counts = np.zeros(NUM_HASHED_TERMS + 1)
    counts[terms] = term_counts
    idf = np.log((counts[NO_TERM] + 2) / (counts + 1)).astype(np.float32)
    idf[NO_TERM] = 0
    return TermWeights(idf, int(counts[NO_TERM]))


def fit_index(
    items: pa.Array,
    texts_df: DataFrame,
    weights: TermWeights,
    workspace: Workspace,
    retrieval: RetrievalConfig,
) -> LatentIndex:
    """Fit an index of `items` for searching the corpus `texts_df`. At least one item must contain a word.

    Only the items' terms become matrix columns. Other terms cannot add to the dot product, but count towards the norms.
    """
    item_passages = Passages.of_texts(items, retrieval.passage_words)
    vocabulary = np.setdiff1d(item_passages.terms, [NO_TERM])
    slots = np.full(NUM_HASHED_TERMS + 1, len(vocabulary), np.int32)
    slots[vocabulary] = np.arange(len(vocabulary))
    idf = weights.idf[vocabulary][:, None]

    def build_matrix_rows(terms: np.ndarray, weight: float) -> pa.RecordBatch:
        flat_slots = slots.take(terms).ravel()
        slot_lists = pa.ListArray.from_arrays(
            np.arange(0, len(flat_slots) + 1, terms.shape[1], np.int32), flat_slots
        )
        return pa.record_batch(
            {
                "slots": slot_lists,
                "scale": np.float32(weight**0.5) / weights.norms(terms),
            }
        )

    sample_size = max(min(retrieval.fitted_passages, weights.passages), 1)
    corpus_weight = retrieval.corpus_weight * min(
        len(item_passages.terms) / sample_size, 1
    )

    def build_corpus_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield build_matrix_rows(
                Passages.of_texts(batch["text"], retrieval.passage_words).terms,
                corpus_weight,
            )

    schema = "slots array<int>, scale float"
    sample_df = texts_df.filter(
        uniform(*texts_df.columns, F.lit(retrieval.seed)) * weights.passages
        < sample_size
    ).select("text")
    item_rows_df = texts_df.sparkSession.createDataFrame(
        pa.table(build_matrix_rows(item_passages.terms, 1)), schema
    ).coalesce(1)
    matrix_df = workspace.stage(
        sample_df.mapInArrow(build_corpus_rows, schema)
        .union(item_rows_df)
        .hint("rebalance")
    )

    singular_vectors = compute_right_singular_vectors(matrix_df, idf, retrieval)
    loadings = np.pad(singular_vectors * idf, [(0, 1), (0, 0)])
    embeddings = (
        _sum_rows_by_slot(loadings, np.sort(slots.take(item_passages.terms), axis=1))
        / weights.norms(item_passages.terms)[:, None]
    )
    # Rank truncation shrinks item vectors, so rescale them to give exact copies a cosine of 1 at any rank.
    probes = (
        embeddings
        / np.maximum(np.einsum("ij,ij->i", embeddings, embeddings), 1e-12)[:, None]
    )
    passage_lengths = np.minimum(
        np.diff(Words.of(items).bounds)[item_passages.text] - item_passages.start,
        retrieval.passage_words,
    )
    cosine_thresholds = retrieval.min_cosine * np.sqrt(
        passage_lengths / retrieval.passage_words, dtype=np.float32
    )
    return LatentIndex(
        weights,
        slots,
        loadings,
        probes,
        item_passages.text,
        item_passages.start,
        cosine_thresholds,
    )


def compute_right_singular_vectors(
    matrix_df: DataFrame, column_scales: np.ndarray, retrieval: RetrievalConfig
) -> np.ndarray:
    """Return the top right singular vectors of a distributed sparse matrix A as columns, using randomised SVD.

    Each row of A holds `scale` times the column scale at the indices in `slots`. Each pass over the data multiplies
    the Gram matrix A^T A by a tall-and-skinny matrix.
    """
    sketch_size = min(retrieval.rank + _OVERSAMPLING, len(column_scales))

    def multiply_by_gram_matrix(thin: np.ndarray) -> np.ndarray:
        basis_broadcast = matrix_df.sparkSession.sparkContext.broadcast(
            np.pad(thin * column_scales, [(0, 1), (0, 0)])
        )
        schema = "stripe int, product binary"
        stripes_df = matrix_df.mapInArrow(
            partial(_compute_gram_stripes, thin=basis_broadcast), schema
        )
        stripe_sums = sorted(
            stripes_df.groupBy("stripe").applyInArrow(_sum_stripes, schema).collect()
        )
        basis_broadcast.destroy()
        product = np.frombuffer(
            b"".join(row.product for row in stripe_sums), np.float32
        )
        return product.reshape(-1, sketch_size)[:-1] * column_scales

    product = np.random.default_rng(retrieval.seed).standard_normal(
        (len(column_scales), sketch_size), np.float32
    )
    for _ in range(retrieval.power_iterations + 1):
        basis = np.linalg.qr(product).Q
        product = multiply_by_gram_matrix(basis)
    eigenvectors = np.linalg.eigh(basis.T @ product).eigenvectors
    return basis @ eigenvectors[:, ::-1][:, : retrieval.rank]


def _compute_gram_stripes(
    batches: Iterator[pa.RecordBatch], thin: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's contribution to A^T A times `thin`, split into stripes (blocks of term rows)."""
    product = np.zeros_like(thin.value)
    for batch in batches:
        for offset in range(0, len(batch), _PASSAGES_PER_BATCH):
            block = batch.slice(offset, _PASSAGES_PER_BATCH)
            unique_slots, column_indices = np.unique(
                block["slots"].flatten().to_numpy().reshape(len(block), -1),
                return_inverse=True,
            )
            dense = np.zeros((len(block), len(unique_slots)), np.float32)
            np.put_along_axis(
                dense, column_indices, block["scale"].to_numpy()[:, None], axis=1
            )
            product[unique_slots] += dense.T @ (dense @ thin.value[unique_slots])
    stripe_offsets = range(0, len(product), _TERMS_PER_STRIPE)
    stripes = [
        product[offset : offset + _TERMS_PER_STRIPE].tobytes()
        for offset in stripe_offsets
    ]
    yield pa.record_batch(
        {"stripe": pa.array(stripe_offsets, pa.int32()), "product": stripes}
    )


def _sum_stripes(shares: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(partial_product.as_buffer(), np.float32)
        for partial_product in shares["product"]
    )
    return pa.table({"stripe": shares["stripe"][:1], "product": [total.tobytes()]})


def _sum_rows_by_slot(loadings: np.ndarray, sorted_slots: np.ndarray) -> np.ndarray:
    """Sum the `loadings` rows indexed by each row of `sorted_slots`. The last row of `loadings` must be all zeros."""
    total = np.zeros((len(sorted_slots), loadings.shape[1]), np.float32)
    for slots in sorted_slots.T[sorted_slots.min(axis=0) < len(loadings) - 1]:
        total += loadings.take(slots, axis=0)
    return total
