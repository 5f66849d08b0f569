import math
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmill.llm.personal_data import (
    PATTERNS,
    normalise_entity,
    find_personal_data,
    replace_spans,
)
from jobmill.llm.sanitisation import SanitisationPolicy, sanitise
from jobmill.llm.support.words import WORD_PATTERN
from tests.comparison import collect_rows
from tests.llm.corpus import documents, generate_text

# All addresses, numbers and medical conditions in this file are synthetic test data.


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("😀 a.b+c@mail.example.com.", "😀 [EMAIL]."),
        ("a@localhost", "a@localhost"),
        ("192.0.2.255 192.0.2.256 0001.0.0.0", "[IP] 192.0.2.256 [IP]"),
        ("999.1.2.3.4", "999.1.2.3.4"),
        ("4111 1111-1111 1111, 4111111111111112", "[CARD], 4111111111111112"),
        (
            "00000000000, 000000000000, 00000000000000000000",
            "00000000000, [CARD], 00000000000000000000",
        ),
        ("+1 (202) 555-0100. +1 555 0100", "[PHONE]. +1 555 0100"),
        ("+000000000000, 192.0.2.1@example.com", "[PHONE], [EMAIL]"),
    ],
)
def test_pii_patterns_handle_edge_cases(text, masked):
    assert replace_spans(text, find_personal_data(text)) == masked


def test_spans_use_code_point_offsets_and_break_ties_by_kind():
    assert [span[:3] for span in find_personal_data("😀 192.0.2.1@a.b")] == [
        ("email", 2, 15),
        ("ip", 2, 11),
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(["a", "1", "1.", "12.3", "@", "a@b.c", ".", "_", "-", " "]),
        max_size=16,
    ).map("".join)
)
def test_regex_skip_verb_does_not_change_matches(text):
    for pattern in PATTERNS.values():
        reference_pattern = re.compile(pattern.pattern.replace("+(*SKIP)", ""))
        assert [match.span() for match in pattern.finditer(text)] == [
            match.span() for match in reference_pattern.finditer(text)
        ]


def test_detects_pii_after_very_long_words():
    text = f"{'a' * 300_000} {'7' * 300_000}.1.1.1 x@example.org"
    assert [span.kind for span in find_personal_data(text)] == ["email"]


def reference_disclosures(texts, taxonomy):
    """Compute PMI and information content (IC) for each risky `(entity, term)` pair from document frequencies."""

    def expand_terms(words):
        return {
            *words,
            *(
                f"[{taxonomy[word]}]" if word in taxonomy else f"{word[:3]}*"
                for word in words
            ),
        }

    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    for text in filter(None, texts):
        entities = {normalise_entity(text, span) for span in find_personal_data(text)}
        terms = expand_terms(WORD_PATTERN.findall(text.lower()))
        term_counts.update(terms)
        entity_counts.update(entities)
        pair_counts.update(product(entities, terms))
    scores = {}
    for (entity, term), pair_count in pair_counts.items():
        ic = math.log2(len(texts) / entity_counts[entity])
        scores[entity, term] = math.log2(pair_count / term_counts[term]) + ic, ic
    return {pair: (pmi, ic) for pair, (pmi, ic) in scores.items() if pmi > 0.9 * ic}


def test_quasi_identifiers_are_generalised_or_removed(spark, workspace):
    note = "Xylophonist of the clinic in 90210 has Gout"
    sensitive_rows = [(i, f"{note} Pat@example.com {'ka ' * i}") for i in range(3)]
    sensitive_rows.append(
        (3, f"xylophonist {generate_text(3, 20_000)} the xylophonist pat@example.com")
    )
    background_rows = [
        (i, f"the clinic in 902{i} of ka has {generate_text(i, 20)}")
        for i in range(20, 60)
    ]
    duplicate_rows = [
        (70, "quixotic 192.0.2.7"),
        (70, "quixotic 192.0.2.7"),
        (None, "quixotic 192.0.2.7"),
    ]
    rows = (
        sensitive_rows
        + background_rows
        + duplicate_rows
        + [(80, None), (81, ""), (82, "flu"), (83, "flu")]
    )
    taxonomy = {"gout": "illness", "flu": "illness"}
    result = sanitise(
        documents(spark, rows), workspace, SanitisationPolicy(taxonomy=taxonomy)
    )
    expected = reference_disclosures([text for _, text in rows], taxonomy)
    quasi_identifiers = {
        term for entity, term in expected if entity == "email:pat@example.com"
    }
    sanitised_filler = " ".join(
        (
            word
            if word not in quasi_identifiers
            else "[REMOVED]" if f"{word[:3]}*" in quasi_identifiers else f"{word[:3]}*"
        )
        for word in generate_text(3, 20_000).split()
    )

    actual = result.documents.collect()
    texts = {row.doc_id: row.text for row in actual}
    assert len(actual) == len(rows)
    assert texts[0] == "[REMOVED] of the clinic in 902* has [illness] [EMAIL] "
    assert texts[3] == f"[REMOVED] {sanitised_filler} the [REMOVED] [EMAIL]"
    assert texts[70] == texts[None] == "[REMOVED] [IP]"
    assert texts.items() >= {*background_rows, (80, ""), (81, "")}
    spans = next(row.spans for row in actual if row.doc_id == 0)
    assert [span.kind for span in spans] == [
        "removed",
        "generalised",
        "generalised",
        "email",
    ]
    assert [(span.start, span.end) for span in spans] == [
        (0, 11),
        (29, 34),
        (39, 43),
        (44, 59),
    ]

    expected_bits = pytest.approx(math.log2(len(rows) / 4))
    risky_terms = ("90210", "gout", "xyl*", "xylophonist")
    disclosures = collect_rows(result.disclosures, "term", "pmi", "ic")
    assert [row for row in disclosures if row[0] in risky_terms] == [
        (term, expected_bits, expected_bits) for term in risky_terms
    ]
    expected_rows = sorted((term, *scores) for (_, term), scores in expected.items())
    assert disclosures == [
        (term, pytest.approx(pmi), pytest.approx(ic)) for term, pmi, ic in expected_rows
    ]


@pytest.mark.parametrize("copies", [1, 30])
def test_entity_in_single_distinct_text_is_protected(spark, workspace, copies):
    rows = [(i, "the xylophonist pat@example.com") for i in range(copies)]
    background_rows = [(i, f"the {generate_text(i, 9)}") for i in range(100, 170)]
    actual = collect_rows(
        sanitise(documents(spark, rows + background_rows), workspace).documents,
        "doc_id",
        "text",
    )
    assert (
        actual
        == [(i, "the [REMOVED] [EMAIL]") for i in range(copies)] + background_rows
    )


@pytest.mark.parametrize("near", [0, 3, 9])
def test_quasi_identifier_is_redacted_at_any_distance_from_entity(
    spark, workspace, near
):
    bodies = ["the " * (i if i < near else 500 + i) for i in range(10)]
    rows = [(i, f"Quillfeather {body}pat@example.com") for i, body in enumerate(bodies)]
    background_rows = [(i, f"the {generate_text(i, 9)}") for i in range(100, 170)]
    actual = collect_rows(
        sanitise(documents(spark, rows + background_rows), workspace).documents,
        "doc_id",
        "text",
    )
    assert (
        actual
        == [(i, f"[REMOVED] {body}[EMAIL]") for i, body in enumerate(bodies)]
        + background_rows
    )


def test_cooccurring_entities_are_scored_separately(spark, workspace):
    contact_list = " ".join(f"name{i} user{i}@example.com" for i in range(30))
    texts = [
        contact_list,
        contact_list,
        "name3 zither user3@example.com",
        "zither user4@example.com",
        *["the name5"] * 40,
    ]
    actual = collect_rows(
        sanitise(documents(spark, list(enumerate(texts))), workspace).disclosures,
        "term",
        "pmi",
    )
    expected = sorted(
        (term, pmi) for (_, term), (pmi, _) in reference_disclosures(texts, {}).items()
    )
    assert actual == [(term, pytest.approx(pmi)) for term, pmi in expected]


@pytest.mark.parametrize(
    ("everywhere", "alias"), [(False, "Xylophonist"), (True, "[REMOVED]")]
)
def test_quasi_identifier_is_optionally_redacted_in_documents_without_entity(
    spark, workspace, everywhere, alias
):
    rows = [(i, f"the xylophonist pat@example.com{' the' * i}") for i in range(6)]
    background_rows = [(i, f"the {generate_text(i, 9)}") for i in range(20, 90)]
    docs_df = documents(
        spark,
        [*rows, (8, None), (9, ""), (None, "Ask the Xylophonist."), *background_rows],
    )
    texts = dict(
        collect_rows(
            sanitise(
                docs_df, workspace, SanitisationPolicy(everywhere=everywhere)
            ).documents,
            "doc_id",
            "text",
        )
    )
    assert texts.items() >= {
        (0, "the [REMOVED] [EMAIL]"),
        (None, f"Ask the {alias}."),
        (8, ""),
        (9, ""),
        *background_rows,
    }


@pytest.mark.parametrize("everywhere", [False, True])
def test_empty_input_returns_no_rows(spark, workspace, everywhere):
    assert sanitise(
        documents(spark, []), workspace, SanitisationPolicy(everywhere=everywhere)
    ).documents.isEmpty()


def test_texts_without_words_pass_through(spark, workspace):
    result = sanitise(documents(spark, [(1, None), (2, "?")]), workspace)
    assert collect_rows(result.documents) == [(1, [], ""), (2, [], "?")]
