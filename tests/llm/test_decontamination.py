import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmill.llm.decontamination import (
    MatchThresholds,
    lcs_length,
    drop_contaminated,
    find_contamination,
)
from jobmill.llm.latent_index import RetrievalConfig, compute_right_singular_vectors
from jobmill.llm.queries import benchmark_contamination
from jobmill.llm.support.words import WORD_PATTERN
from jobmill.queries.tables import read_table
from jobmill.session import create_small_df
from tests.comparison import collect_rows
from tests.llm.corpus import documents, generate_text, table

BENCHMARK_SCHEMA = "item_id long, text string"


def make_contaminated_text(seed, passage, num_prefix_words=100):
    return f"{generate_text(seed, num_prefix_words)} {passage} {generate_text(seed + 1, 60)}"


def make_paraphrase(text, stride):
    """Return a synthetic paraphrase that replaces one word in every `stride` words."""
    return " ".join(
        f"other{index}" if index % stride == 1 else word
        for index, word in enumerate(text.split())
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=70), st.lists(st.integers(0, 4), max_size=70)
)
def test_bit_parallel_lcs_matches_dynamic_programming(pattern, text):
    lengths = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for i, a in enumerate(pattern):
        for j, b in enumerate(text):
            lengths[i + 1, j + 1] = (
                lengths[i, j] + 1
                if a == b
                else max(lengths[i, j + 1], lengths[i + 1, j])
            )
    assert lcs_length(pattern, text) == lengths[-1, -1]


def test_randomised_svd_finds_top_singular_vectors(spark):
    rng = random.Random(0)
    rows = [
        ([12 * (row % 5) + term for term in rng.sample(range(12), 9)], 1.0 + row % 5)
        for row in range(600)
    ]
    scales = np.linspace(1, 2, 60, dtype=np.float32)[:, None]
    dense = np.zeros((600, 60))
    for row, (indices, scale) in enumerate(rows):
        dense[row, indices] = scale * scales[indices, 0]
    matrix = create_small_df(spark, rows, "slots array<int>, scale float").coalesce(2)
    singular_vectors = compute_right_singular_vectors(
        matrix, scales, RetrievalConfig(rank=4, power_iterations=2)
    )
    assert np.abs(np.linalg.svd(dense).Vh[:4] @ singular_vectors) == pytest.approx(
        np.eye(4), abs=0.01
    )


def test_detects_copies_and_paraphrases_in_edge_case_inputs(spark, workspace):
    items = [generate_text(900, 15), generate_text(901, 40), generate_text(902, 130)]
    shuffled = " ".join(random.Random(0).sample(items[1].split(), 40))
    clean_rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(40)]
    clean_rows += [
        (50, None),
        (51, ""),
        (52, "?!"),
        (53, make_contaminated_text(1, shuffled)),
        (54, make_contaminated_text(2, generate_text(901, 8))),
    ]
    contaminated_rows = [
        (60, make_contaminated_text(3, items[0].upper().replace(" ", ",\n"))),
        (61, make_contaminated_text(4, make_paraphrase(items[1], 4))),
        (62, f"{generate_text(5, 60_000)} {items[2]}"),
        (63, f"{'spam ' * 99}{items[0]}{' spam' * 99} {items[1]}"),
        (None, items[1]),
        (None, items[1]),
    ]
    corpus = documents(spark, clean_rows + contaminated_rows)
    benchmark = table(
        spark,
        [*enumerate(items), (1, items[1]), (7, None), (None, "")],
        BENCHMARK_SCHEMA,
    )
    matches = find_contamination(
        corpus, benchmark, workspace, checks=MatchThresholds(block_characters=700)
    )
    assert collect_rows(matches, "doc_id", "item_id", "kind", "lcs_share") == [
        (None, 1, "copy", 1),
        (None, 1, "copy", 1),
        (60, 0, "copy", 1),
        (61, 1, "paraphrase", 0.75),
        (62, 2, "copy", 1),
        (63, 0, "copy", 1),
        (63, 1, "copy", 1),
    ]
    assert collect_rows(matches.filter("doc_id = 62"), "first_word") == [(60_000,)]
    assert collect_rows(drop_contaminated(corpus, matches)) == collect_rows(
        documents(spark, clean_rows)
    )


def test_detects_excerpts_of_long_item(spark, workspace):
    item_words = generate_text(903, 200).split()
    excerpts = [" ".join(item_words[start : start + 60]) for start in range(0, 141, 7)]
    excerpt_rows = [
        (100 + i, make_contaminated_text(2 * i, text))
        for i, text in enumerate(excerpts)
    ]
    excerpt_rows.append(
        (150, make_contaminated_text(70, make_paraphrase(excerpts[10], 5)))
    )
    clean_rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(40)] + [
        (50, make_contaminated_text(80, " ".join(item_words[-10:])))
    ]
    corpus = documents(
        spark,
        [
            *clean_rows,
            *excerpt_rows,
            (
                200,
                make_contaminated_text(90, make_paraphrase(" ".join(item_words), 100)),
            ),
        ],
    )
    matches = find_contamination(
        corpus, table(spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA), workspace
    )
    assert collect_rows(matches, "doc_id", "kind") == [
        *((doc_id, "excerpt") for doc_id, _ in excerpt_rows),
        (200, "paraphrase"),
    ]
    assert (
        collect_rows(drop_contaminated(corpus, matches), "doc_id", "text") == clean_rows
    )


def test_loose_paraphrase_matches_only_when_answer_is_present(spark, workspace):
    question = [f"q{i}" for i in range(40)]
    rotated = " ".join(question[20:] + question[:20])
    corpus = documents(
        spark,
        [
            (1, make_contaminated_text(1, f"{rotated} forty two")),
            (2, make_contaminated_text(2, f"{rotated} forty one")),
        ],
    )
    benchmark = table(
        spark,
        [(5, " ".join(question), "Forty-two")],
        f"{BENCHMARK_SCHEMA}, solution string",
    )
    matches = find_contamination(corpus, benchmark, workspace, answer_column="solution")
    assert collect_rows(matches, "doc_id", "lcs_share", "answer_found") == [
        (1, 0.5, True)
    ]


def test_recall_holds_with_far_more_items_than_latent_dimensions(spark, workspace):
    items = [generate_text(10_000 + i, 20 + i % 40) for i in range(1500)]
    rows = [
        (i, make_contaminated_text(2 * i, make_paraphrase(items[i], 5), 50 + i % 48))
        for i in range(300)
    ]
    matches = find_contamination(
        documents(spark, rows),
        table(spark, list(enumerate(items)), BENCHMARK_SCHEMA),
        workspace,
    )
    match_counts = Counter(
        doc_id == item_id
        for doc_id, item_id in collect_rows(matches, "doc_id", "item_id")
    )
    assert match_counts[True] >= 0.95 * 300
    assert match_counts[False] == 0


def test_empty_inputs_produce_no_matches(spark, workspace):
    assert find_contamination(
        documents(spark, []), table(spark, [(1, "a b c")], BENCHMARK_SCHEMA), workspace
    ).isEmpty()
    assert find_contamination(
        documents(spark, [(1, "a b c")]), table(spark, [], BENCHMARK_SCHEMA), workspace
    ).isEmpty()


def test_contamination_query_matches_brute_force(spark, data_dir):
    def read_normalised_texts(table_name, id_column):
        rows = collect_rows(read_table(spark, data_dir, table_name), id_column, "text")
        return [
            (row_id, f" {' '.join(WORD_PATTERN.findall(text.lower()))} ")
            for row_id, text in rows
        ]

    items = read_normalised_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_normalised_texts("documents", "doc_id")
        for item_id, item_text in items
        if item_text in text
    ]
    assert expected
    assert (
        collect_rows(benchmark_contamination(spark, data_dir), "doc_id", "item_id")
        == expected
    )
