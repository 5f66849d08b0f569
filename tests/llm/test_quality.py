import numpy as np
import pytest

from jobmill.llm.quality import QualityTrainingConfig, fit_classifier, fit_platt_scaling
from jobmill.llm.queries import quality_scores
from jobmill.queries.tables import read_table
from jobmill.storage.workspace import Workspace
from tests.comparison import collect_rows
from tests.llm.corpus import documents, generate_text, table

LABEL_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed, num_words=80):
    """Generate deliberately corrupted text to use as a low-quality example."""
    return (
        generate_text(seed, num_words).replace(" ", " | ")
        if seed % 2
        else generate_text(seed, num_words).upper().replace(" ", "!! ")
    )


def collect_scores(classifier, docs_df):
    return [
        score for _, score in collect_rows(docs_df.select("doc_id", classifier.score()))
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (i, generate_text(i) if i % 3 else generate_corrupted_text(i))
        for i in range(400)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(400)]
    rows += [
        (500, None),
        (501, ""),
        (None, generate_corrupted_text(1)),
        (502, generate_corrupted_text(2)),
        (503, generate_corrupted_text(3)),
        rows[1],
    ]
    labels += [
        (500, 1),
        (501, 1),
        (None, 1),
        (502, None),
        (503, 0),
        (503, 1),
        (1, 1),
        (999, 0),
    ]
    with Workspace(spark) as workspace:
        labels = table(spark, labels, LABEL_SCHEMA)
        return fit_classifier(
            documents(spark, rows),
            labels,
            workspace,
            QualityTrainingConfig(max_examples=300),
        )


def test_classifies_unseen_texts_of_any_length(spark, classifier):
    texts = [
        generate_text(1000),
        generate_text(1001, 50_000),
        generate_corrupted_text(1002),
        generate_corrupted_text(1003),
        f"{generate_text(1004, 500)} {generate_corrupted_text(1005, 20_000)}",
    ]
    scores = collect_scores(
        classifier, documents(spark, list(enumerate([*texts, "", None])))
    )
    assert min(scores[:2]) > 0.9
    assert max(scores[2:]) < 0.1
    assert scores[-2:] == [0, 0]


def test_quality_filter_preserves_duplicates_and_columns(spark, classifier):
    docs_df = documents(
        spark,
        [
            (1, generate_text(700)),
            (1, generate_text(700)),
            (None, generate_text(701)),
            (2, generate_corrupted_text(702)),
            (3, None),
        ],
    )
    assert collect_rows(classifier.keep_good(docs_df)) == collect_rows(docs_df)[:3]
    assert classifier.keep_good(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("qualities", "is_good"),
    [([], True), ([0], False), ([1] * 9, True), ([0] * 9, False)],
)
def test_fit_handles_empty_or_single_class_labels(spark, workspace, qualities, is_good):
    docs_df = documents(spark, [(i, generate_text(i)) for i in range(12)])
    model = fit_classifier(
        docs_df, table(spark, list(enumerate(qualities)), LABEL_SCHEMA), workspace
    )
    assert {score >= 0.5 for score in collect_scores(model, docs_df)} == {is_good}


def test_skewed_doc_id_does_not_inflate_training_sample(spark, workspace, monkeypatch):
    rows = [
        (i, generate_text(i) if i % 2 else generate_corrupted_text(i)) for i in range(8)
    ]
    docs_df = documents(
        spark, rows * 50 + [(1, generate_text(seed)) for seed in range(100, 400)]
    )
    labels_df = table(spark, [(i, i % 2) for i in range(8)], LABEL_SCHEMA)
    original_collect = type(docs_df).collect
    row_counts = []

    def collect_spy(df):
        result = original_collect(df)
        row_counts.append(len(result))
        return result

    monkeypatch.setattr(type(docs_df), "collect", collect_spy)
    fit_classifier(
        docs_df,
        labels_df,
        workspace,
        QualityTrainingConfig(max_examples=8, pieces_per_example=1),
    )
    assert 0 < max(row_counts) <= 8


def test_platt_scaling_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(0, 0.1, 20_000)
    is_positive = rng.random(20_000) < 1 / (1 + np.exp(-30 * raw_scores - 1))
    assert fit_platt_scaling(raw_scores, is_positive) == pytest.approx((30, 1), rel=0.1)


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    held_out_df = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    quality, predicted, score = np.array(
        collect_rows(held_out_df, "quality", "predicted", "score")
    ).T
    assert predicted[quality == 1].mean() > 0.97
    assert predicted[quality == 0].mean() < 0.2
    assert np.mean((score - quality) ** 2) < 0.03
