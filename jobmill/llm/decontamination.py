"""Benchmark decontamination: detect exact copies and paraphrases of benchmark items in a corpus.

Latent semantic retrieval generates candidate passages for each item. The context around each candidate is then verified
using longest common subsequence (LCS) length, IDF-weighted word overlap and the presence of the item's answer.
If a long item fails verification as a whole, the same checks are applied to its retrieved passage.
Retrieval and verification run in the task that reads the text, so the corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmill.llm.latent_index import (
    NUM_HASHED_TERMS,
    LatentIndex,
    Passages,
    RetrievalConfig,
    compute_term_weights,
    fit_index,
)
from jobmill.llm.support.batches import broadcast_model, iter_text_slices
from jobmill.llm.support.frames import join_by_document, text_key, text_or_empty
from jobmill.llm.support.words import Words
from jobmill.storage.workspace import Workspace

MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_key": pa.int64(),
        "item_id": pa.int64(),
        "kind": pa.string(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
        "first_word": pa.int64(),
    }
)
_MATCH_KINDS_BY_STRENGTH = ("excerpt", "paraphrase", "copy")


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for matching a benchmark item against a text window `stretch` times its length.

    The window must cover at least `min_weight_share` of the item's IDF weight, which rules out matches on common words
    alone. Its LCS with the item must cover `min_lcs_share` of the item's words, or only `min_lcs_share_with_answer`
    if the answer appears verbatim nearby. If an item has no answer, its last `answer_words` words are used instead.
    Items are indexed in blocks of about `block_characters` characters to bound driver memory and broadcast size;
    each block costs two additional corpus scans.
    """

    min_lcs_share: float = 0.6
    min_lcs_share_with_answer: float = 0.35
    min_weight_share: float = 0.5
    answer_words: int = 4
    stretch: float = 1.5
    block_characters: int = 1_000_000


@dataclass(frozen=True)
class BenchmarkItem:
    """A benchmark item whose text and answer are stored as word hashes."""

    item_id: int | None
    words: np.ndarray
    answer: np.ndarray


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    workspace: Workspace,
    retrieval: RetrievalConfig = RetrievalConfig(),
    checks: MatchThresholds = MatchThresholds(),
    answer_column: str | None = None,
) -> DataFrame:
    """Return one `MATCH_SCHEMA` row per matching pair of document row and benchmark item `(item_id, text)`.

    `kind` is "copy" if the item appears verbatim, ignoring case and punctuation, and "paraphrase" otherwise. It is
    "excerpt" if only one passage of the item matches, in which case `lcs_share` and `first_word` refer to that passage.
    If an item matches a text more than once, the best match is reported, with ties going to the earliest. Texts are
    not truncated. Documents and items whose text is null or has no words never match. Null IDs are preserved.
    Duplicate documents are reported separately, while duplicate items are deduplicated. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    spark = documents.sparkSession
    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    keyed_df = texts_df.select(
        F.col("doc_id").cast("long"), text_key().alias("text_key"), "text"
    )
    weights = compute_term_weights(texts_df, retrieval)

    match_dfs = [spark.createDataFrame(MATCH_SCHEMA.empty_table())]
    for item_ids, item_texts, answers in _iter_item_blocks(
        benchmark, answer_column, checks.block_characters
    ):
        items = [
            BenchmarkItem(
                item_id, words, answer if len(answer) else words[-checks.answer_words :]
            )
            for item_id, words, answer in zip(
                item_ids, _hash_words(item_texts), _hash_words(answers)
            )
        ]
        if any(len(item.words) for item in items):
            index_broadcast = broadcast_model(
                spark,
                (fit_index(item_texts, texts_df, weights, workspace, retrieval), items),
            )
            search_fn = partial(
                _search_partition,
                shared=index_broadcast,
                passage_words=retrieval.passage_words,
                checks=checks,
            )
            match_dfs.append(
                workspace.stage(keyed_df.mapInArrow(search_fn, match_dfs[0].schema))
            )
            index_broadcast.destroy()
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the documents matched by `find_contamination`, preserving all columns."""
    return join_by_document(documents, matches.select("doc_id", "text_key"), "anti")


def lcs_length(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the longest common subsequence length, using the bit-vector algorithm of Crochemore et al. (2001)."""
    position_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        position_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for mask in filter(None, map(position_masks.get, text)):
        matches = unmatched & mask
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(pattern) - unmatched.bit_count()


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    passage_words: int,
    checks: MatchThresholds,
) -> Iterator[pa.RecordBatch]:
    index, items = shared.value
    for batch in iter_text_slices(batches):
        words = Words.of(batch["text"])
        hashes = words.hashes()
        passages = Passages.of(words.bounds, hashes, passage_words)

        best_matches, max_cosines = {}, defaultdict(float)
        for passage_idx, probe_idx, cosine in index.search(passages):
            row_idx, start, item_idx = (
                int(passages.text[passage_idx]),
                int(passages.start[passage_idx]),
                int(index.owners[probe_idx]),
            )
            max_cosines[row_idx, item_idx] = max(
                max_cosines[row_idx, item_idx], min(cosine, 1)
            )
            current_best = best_matches.get((row_idx, item_idx))
            if current_best and current_best["kind"] == "copy":
                continue
            doc_hashes = hashes[words.bounds[row_idx] : words.bounds[row_idx + 1]]
            match = _verify_match(
                items[item_idx], doc_hashes, start, start + passage_words, index, checks
            )
            if not match and len(items[item_idx].words) > passage_words:
                excerpt = _extract_excerpt(
                    items[item_idx], int(index.starts[probe_idx]), passage_words
                )
                if match := _verify_match(
                    excerpt, doc_hashes, start, start + passage_words, index, checks
                ):
                    match["kind"] = "excerpt"
            if match and (
                not current_best
                or _match_sort_key(match) > _match_sort_key(current_best)
            ):
                best_matches[row_idx, item_idx] = match

        doc_keys = (
            batch.select(["doc_id", "text_key"])
            .take(pa.array([row_idx for row_idx, _ in best_matches], pa.int64()))
            .to_pylist()
        )
        rows = [
            key | match | {"cosine": max_cosines[pair]}
            for key, (pair, match) in zip(doc_keys, best_matches.items())
        ]
        yield pa.RecordBatch.from_pylist(rows, MATCH_SCHEMA)


def _extract_excerpt(item: BenchmarkItem, start: int, width: int) -> BenchmarkItem:
    """Return one passage of an item, extending a short final passage backwards so it cannot match on fewer words."""
    return replace(item, words=item.words[: start + width][-width:])


def _match_sort_key(match: dict) -> tuple[int, float]:
    return _MATCH_KINDS_BY_STRENGTH.index(match["kind"]), match["lcs_share"]


def _verify_match(
    item: BenchmarkItem,
    doc_hashes: np.ndarray,
    start: int,
    stop: int,
    index: LatentIndex,
    checks: MatchThresholds,
) -> dict | None:
    """Return match details for an item around word offsets `start` to `stop`, or None if it fails the thresholds."""
    window_size = int(np.ceil(checks.stretch * len(item.words)))
    context_start = max(start - window_size, 0)
    context = doc_hashes[context_start : stop + window_size + len(item.answer)]
    item_terms = np.unique(item.words)
    idf = index.weights.idf[item_terms % NUM_HASHED_TERMS]

    # Select the sliding window with the highest total IDF weight of distinct item words.
    lookup_indices = np.minimum(
        np.searchsorted(item_terms, context), len(item_terms) - 1
    )
    positions = np.flatnonzero(item_terms[lookup_indices] == context)
    positions = positions[np.argsort(lookup_indices[positions], kind="stable")]
    term_indices = lookup_indices[positions]
    prev_positions = np.where(
        np.diff(term_indices, prepend=-1) == 0, np.roll(positions, 1), -1
    )
    weight_increments = np.bincount(
        np.maximum(prev_positions + 1, positions - window_size + 1),
        idf[term_indices],
        len(context) + 1,
    )
    window_weights = np.cumsum(
        weight_increments
        - np.bincount(positions + 1, idf[term_indices], len(context) + 1)
    )
    if window_weights.max() < checks.min_weight_share * idf.sum():
        return None

    copy_start = _find_subarray(item.words, context)
    best_starts = np.flatnonzero(np.isclose(window_weights, window_weights.max()))
    window_start = (
        copy_start if copy_start >= 0 else int(best_starts[len(best_starts) // 2])
    )
    lcs_share = lcs_length(
        item.words.tolist(), context[window_start : window_start + window_size].tolist()
    ) / len(item.words)
    answer_found = _find_subarray(item.answer, context) >= 0
    if lcs_share < (
        checks.min_lcs_share_with_answer if answer_found else checks.min_lcs_share
    ):
        return None
    return {
        "item_id": item.item_id,
        "kind": "copy" if copy_start >= 0 else "paraphrase",
        "lcs_share": lcs_share,
        "answer_found": answer_found,
        "first_word": context_start + window_start,
    }


def _find_subarray(needle: np.ndarray, haystack: np.ndarray) -> int:
    """Return the index of the first occurrence of a word hash sequence, or -1 if it is not found."""
    return haystack.tobytes().find(needle.tobytes()) // haystack.itemsize


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    return np.split(words.hashes(), words.bounds[1:-1])


def _iter_item_blocks(
    benchmark: DataFrame, answer_column: str | None, block_characters: int
) -> Iterator[tuple[list[int | None], pa.Array, pa.Array]]:
    """Yield the IDs, texts and answers of the deduplicated benchmark items, one block at a time."""
    answer_expr = F.coalesce(answer_column, F.lit("")) if answer_column else F.lit("")
    items_df = benchmark.select(
        "item_id", text_or_empty().alias("text"), answer_expr.alias("answer")
    )
    num_blocks = -(
        -(items_df.selectExpr("sum(length(text) + length(answer))").first()[0] or 0)
        // block_characters
    )
    for block_idx in range(num_blocks):
        rows = set(
            items_df.filter(
                F.pmod(F.xxhash64(*items_df.columns), num_blocks) == block_idx
            ).collect()
        )
        if rows:
            item_ids, texts, answers = zip(*sorted(rows, key=repr))
            yield item_ids, pa.array(texts), pa.array(answers)
