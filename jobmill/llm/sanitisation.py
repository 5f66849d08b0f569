"""Information-theoretic sanitisation of personal data (PII), based on Sánchez and Batet (2016).

Masking an address is not enough if another term in the document occurs almost exclusively with it. The protected
entities are those detected by `personal_data`. This module uses corpus-wide counts to estimate each entity's
information content, IC = -log p(entity), and its pointwise mutual information with each term,
PMI = log(p(entity | term) / p(entity)). A term above the disclosure threshold is generalised, or removed if its
generalisation also exceeds the threshold.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jobmill.llm.personal_data import (
    PREFILTER_PATTERN,
    Span,
    normalise_entity,
    find_personal_data,
    replace_spans,
)
from jobmill.llm.support.batches import SLICE_BYTES, find_run_bounds, iter_text_slices
from jobmill.llm.support.frames import (
    NARROW_ROW_BYTES,
    join_by_document,
    text_key,
    text_or_empty,
)
from jobmill.llm.support.words import WORD_PATTERN, Words
from jobmill.operators.relational import (
    aggregate,
    lookup_join,
    with_join_hint,
    with_columns,
)
from jobmill.storage.workspace import Workspace

REMOVED = "[REMOVED]"

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "replacement": pa.string(),
    }
)
_SANITISED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE), "text": pa.string()}
)
_TERM_LIST_TYPE = pa.list_(pa.struct({"term": pa.string(), "broader": pa.string()}))
_PII_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_key": pa.int64(),
        "entities": pa.list_(pa.binary()),
        "terms": _TERM_LIST_TYPE,
    }
)
_BLOOM_FILTER_WORDS = 2**20


@dataclass(frozen=True)
class SanitisationPolicy:
    """Disclosure threshold and generalisation rules.

    A term co-occurs with an entity if both appear in the same document, at any distance. It is risky if its PMI
    exceeds `max_disclosure` times the entity's IC, as when it appears in only one document and that document contains
    the entity. `taxonomy` is a small mapping from lower-case terms to their generalisations. Other terms are truncated
    to `prefix_characters` characters plus an asterisk, e.g. 90210 becomes 902*. A risky term is replaced in every
    document that contains its entity or, if `everywhere` is set, in all documents, including those without PII.
    """

    max_disclosure: float = 0.9
    prefix_characters: int = 3
    taxonomy: Mapping[str, str] = field(default_factory=dict)
    everywhere: bool = False

    def broader(self, terms: pa.Array) -> pa.Array:
        """Return the generalisation of each term. Brackets and asterisks prevent collisions with real terms."""
        terms = terms.cast(pa.string())
        taxonomy_labels = pa.array(
            [f"[{name}]" for name in self.taxonomy.values()], pa.string()
        )
        prefixes = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, self.prefix_characters), "*", ""
        )
        return pc.coalesce(
            taxonomy_labels.take(
                pc.index_in(terms, pa.array(list(self.taxonomy), pa.string()))
            ),
            prefixes,
        )


@dataclass(frozen=True)
class SanitisationResult:
    """The result of `sanitise`.

    - `documents`: `doc_id`, the sanitised `text`, and its `spans`, sorted by start offset in the original text. A
      span's kind is one of `personal_data.KINDS`, "generalised" or "removed".
    - `disclosures`: each risky `term` or generalisation, the digest of the `entity` it discloses, their `pmi` and the
      entity's `ic`, both in bits. This table is as sensitive as the corpus itself.
    """

    documents: DataFrame
    disclosures: DataFrame


def sanitise(
    documents: DataFrame,
    workspace: Workspace,
    policy: SanitisationPolicy = SanitisationPolicy(),
) -> SanitisationResult:
    """Mask PII, and the terms that disclose it, throughout the full text of each document.

    Documents without PII are unchanged unless `policy.everywhere` is set. Null texts become empty strings. Each input
    row produces one output row, including duplicates and rows with null ids. Duplicate texts all count towards the
    probabilities. Columns other than `doc_id` and `text` are ignored, and empty input produces empty output.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    keyed_texts = texts.withColumn("text_key", text_key())
    pii_documents = workspace.stage(
        keyed_texts.mapInArrow(
            partial(_extract_entities_and_terms, policy=policy),
            from_arrow_schema(_PII_DOCUMENT_SCHEMA),
        )
    )
    entities, cohort_texts = _build_cohorts(pii_documents, workspace)
    risky_term_scores = workspace.stage(_find_risky_terms(texts, cohort_texts, policy))

    if policy.everywhere:
        edit_keys = ["doc_id", "text_key"]
        scope_keys = []
        risky_terms = risky_term_scores.select("term").distinct()
        mentions = _find_candidate_mentions(keyed_texts, risky_terms, policy)
    else:
        edit_keys = ["text_key"]
        scope_keys = ["cohort"]
        risky_terms = risky_term_scores.select("cohort", "term")
        mentions = cohort_texts.select("text_key", "cohort", F.inline("terms"))
    risky_terms = with_join_hint(
        risky_terms,
        risky_terms.selectExpr(f"sum(octet_length(term) + {NARROW_ROW_BYTES})").first()[
            0
        ]
        or 0,
    )
    risky_mentions = lookup_join(mentions, risky_terms, [*scope_keys, "term"], "semi")
    risky_generalisations = risky_terms.selectExpr(
        *scope_keys, "term AS broader", "true AS remove"
    )
    term_actions = aggregate(
        lookup_join(risky_mentions, risky_generalisations, [*scope_keys, "broader"]),
        [*edit_keys, "term", "broader"],
        remove="count(remove) > 0",
    )
    edit_expr = f"struct(term, if(remove, '{REMOVED}', broader))"
    edits = aggregate(
        term_actions, edit_keys, edits=f"map_from_entries(collect_list({edit_expr}))"
    )
    if not policy.everywhere:
        edits = lookup_join(
            pii_documents.select("doc_id", "text_key").distinct(),
            edits,
            edit_keys,
            "inner",
        )
    edits = workspace.stage(edits)

    edit_bytes = edits.selectExpr(
        f"sum(octet_length(string(edits)) + {NARROW_ROW_BYTES} * size(edits))"
    ).first()[0]
    texts_with_edits = join_by_document(texts, edits, "left", edit_bytes or 0)
    disclosures = entities.join(risky_term_scores, "cohort").select(
        "entity", "term", "pmi", "ic"
    )
    return SanitisationResult(
        texts_with_edits.mapInArrow(
            _redact_batches, from_arrow_schema(_SANITISED_SCHEMA)
        ),
        disclosures,
    )


def _build_cohorts(
    pii_documents: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return each entity's `cohort`, and each cohort's distinct texts with their `copies` and `terms`.

    Entities that appear in exactly the same texts have identical counts, so they are scored together as a cohort. The
    terms of a document that lists many addresses are therefore processed once instead of once per address.
    """
    entity_text_counts = aggregate(
        with_columns(pii_documents, entity="explode(entities)"),
        ["entity", "text_key"],
        copies="count(*)",
    )
    entities = workspace.stage(
        aggregate(
            entity_text_counts,
            ["entity"],
            with_entity="sum(copies)",
            cohort="bit_xor(text_key)",
        )
    )
    cohorts = (
        lookup_join(entity_text_counts, entities, ["entity"], "inner")
        .drop("entity")
        .distinct()
    )
    terms = pii_documents.select("text_key", "terms").dropDuplicates(["text_key"])
    return entities, workspace.stage(lookup_join(cohorts, terms, ["text_key"], "inner"))


def _find_risky_terms(
    texts: DataFrame, cohort_texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return `(cohort, term, pmi, ic)` for the terms and generalisations above the disclosure threshold."""
    cohort_terms = with_columns(
        cohort_texts, term="explode(array_union(terms.term, terms.broader))"
    )
    cooccurrences = aggregate(
        cohort_terms, ["cohort", "with_entity", "term"], with_both="sum(copies)"
    )

    partial_counts = texts.select("text").mapInArrow(
        partial(_count_document_frequencies, policy=policy),
        "term string, documents long",
    )
    scores = with_columns(
        lookup_join(
            cooccurrences,
            aggregate(partial_counts, ["term"], with_term="sum(documents)"),
            ["term"],
            "inner",
        ),
        ic=f"log2({texts.count()} / with_entity)",
    )
    scores = scores.selectExpr(
        "cohort", "term", "log2(with_both / with_term) + ic AS pmi", "ic"
    )
    return scores.where(F.col("pmi") > policy.max_disclosure * F.col("ic"))


def _find_candidate_mentions(
    keyed_texts: DataFrame, terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return `(doc_id, text_key, term, broader)` for every occurrence of `terms`, plus a few false positives.

    A fixed-size 8 MB Bloom filter drops nearly all other words before the exact join.
    """

    def compute_bloom_positions(words: Words) -> tuple[np.ndarray, np.ndarray]:
        cell_indices, bit_offsets = np.divmod(
            words.hashes() % (64 * _BLOOM_FILTER_WORDS), 64
        )
        return cell_indices.astype(np.int64), 1 << bit_offsets.astype(np.int64)

    def hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(compute_bloom_positions(Words.of(batch["term"]))), ["cell", "bits"]
            )

    cell_masks = aggregate(
        terms.mapInArrow(hash_terms, "cell long, bits long"),
        ["cell"],
        bits="bit_or(bits)",
    ).toArrow()
    bloom_filter = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bloom_filter[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    bloom_broadcast = keyed_texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe_bloom_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = Words.of(batch["text"])
            cell_indices, bit_masks = compute_bloom_positions(words)
            hit_indices = np.flatnonzero(
                bloom_broadcast.value[cell_indices] & bit_masks
            )
            candidates = words.strings().take(hit_indices).cast(pa.string())
            keys = batch.select(["doc_id", "text_key"]).take(
                np.searchsorted(words.bounds, hit_indices, "right") - 1
            )
            yield keys.append_column("term", candidates).append_column(
                "broader", policy.broader(candidates)
            )

    return keyed_texts.mapInArrow(
        probe_bloom_filter, "doc_id long, text_key long, term string, broader string"
    )


def _extract_entities_and_terms(
    batches: Iterator[pa.RecordBatch], policy: SanitisationPolicy
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document with PII: its entities, and its terms tokenised as in `_count_document_frequencies`."""
    for batch in iter_text_slices(batches):
        entities_by_row = {
            row: sorted(
                {
                    xxhash.xxh3_128_digest(normalise_entity(text, span).encode())
                    for span in spans
                }
            )
            for row, text, spans in _iter_texts_with_personal_data(batch["text"])
        }
        if entities_by_row:
            pii_batch = batch.take(list(entities_by_row))
            vocabulary, row_indices, term_ids = _extract_distinct_terms(
                pii_batch["text"]
            )
            term_structs = pa.StructArray.from_arrays(
                [vocabulary, policy.broader(vocabulary)], ["term", "broader"]
            )
            offsets = np.searchsorted(
                row_indices, np.arange(len(pii_batch) + 1)
            ).astype(np.int32)
            terms = pa.ListArray.from_arrays(offsets, term_structs.take(term_ids))
            yield pa.record_batch(
                [
                    pii_batch["doc_id"],
                    pii_batch["text_key"],
                    list(entities_by_row.values()),
                    terms,
                ],
                _PII_DOCUMENT_SCHEMA,
            )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], policy: SanitisationPolicy
) -> Iterator[pa.RecordBatch]:
    """Yield the per-slice document frequency of each term and each generalisation."""
    for batch in iter_text_slices(batches, 2 * SLICE_BYTES):
        vocabulary, row_indices, term_ids = _extract_distinct_terms(batch["text"])
        generalisations = policy.broader(vocabulary).dictionary_encode()
        yield pa.record_batch({"term": vocabulary, "documents": np.bincount(term_ids)})
        _, term_ids = _deduplicate_pairs(
            row_indices, generalisations.indices.to_numpy()[term_ids]
        )
        yield pa.record_batch(
            {"term": generalisations.dictionary, "documents": np.bincount(term_ids)}
        )


def _redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        all_spans = [[]] * len(batch)
        redacted_texts = [None] * len(batch)
        pii_spans_by_row = {
            row: spans
            for row, _, spans in _iter_texts_with_personal_data(batch["text"])
        }
        for row in (
            pii_spans_by_row.keys()
            | pc.indices_nonzero(batch["edits"].is_valid()).to_pylist()
        ):
            text, spans = batch["text"][row].as_py(), pii_spans_by_row.get(row, [])
            if edits := dict(batch["edits"][row].as_py() or ()):
                starts, ends, terms = _extract_terms_outside_spans(text, spans)
                spans += [
                    Span(
                        "removed" if edits[term] == REMOVED else "generalised",
                        start,
                        end,
                        edits[term],
                    )
                    for start, end, term in zip(
                        starts.tolist(), ends.tolist(), terms.to_pylist()
                    )
                    if term in edits
                ]
                spans.sort(key=lambda span: span.start)
            all_spans[row], redacted_texts[row] = spans, replace_spans(text, spans)
        texts = pc.coalesce(pa.array(redacted_texts, pa.string()), batch["text"])
        yield pa.record_batch(
            [batch["doc_id"], pa.array(all_spans, pa.list_(_SPAN_TYPE)), texts],
            _SANITISED_SCHEMA,
        )


def _iter_texts_with_personal_data(
    texts: pa.Array,
) -> Iterator[tuple[int, str, list[Span]]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        if spans := find_personal_data(text):
            yield row, text, spans


def _extract_terms_outside_spans(
    text: str, spans: list[Span]
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the start offsets, end offsets and lower-case forms of the words that do not overlap any span."""
    starts, ends = (
        np.array([match.span() for match in WORD_PATTERN.finditer(text)], np.int64)
        .reshape(-1, 2)
        .T
    )
    max_span_ends = np.maximum.accumulate([0, *(span.end for span in spans)])
    is_outside_spans = (
        max_span_ends[np.searchsorted([span.start for span in spans], ends)] <= starts
    )
    starts, ends = starts[is_outside_spans], ends[is_outside_spans]
    raw_terms = [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return starts, ends, pc.utf8_lower(pa.array(raw_terms, pa.string()))


def _extract_distinct_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, plus the row index and vocabulary index of each distinct (row, term) pair."""
    words = Words.of(texts)
    terms = words.strings().cast(pa.string()).dictionary_encode()
    row_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    return terms.dictionary, *_deduplicate_pairs(row_indices, terms.indices.to_numpy())


def _deduplicate_pairs(
    row_indices: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(row_indices << 32 | term_ids)
    packed = packed[find_run_bounds(packed)[:-1]]
    return packed >> 32, packed & 0xFFFFFFFF
