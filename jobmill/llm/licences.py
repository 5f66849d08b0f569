"""Licence detection with a trained paragraph classifier, using only DataFrame operations.

A multinomial logistic regression over a paragraph's word unigrams and bigrams assigns a probability to each licence
family and to the "unknown" class. The temperature and the "unknown" bias are calibrated on held-out examples. A
prediction is confirmed only if the paragraph also contains the distinctive bigrams of one of that family's notices.
Scanning broadcast-joins n-grams to the model vocabulary, so paragraphs with no matching n-grams are never shuffled.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmill.llm.licence_notices import FUNCTION_WORDS, LOOKALIKES, NOTICES
from jobmill.llm.support.frames import create_literal_df, text_key, uniform
from jobmill.operators.relational import (
    aggregate,
    lookup_join,
    with_columns,
    with_columns_no_pushdown,
)
from jobmill.storage.workspace import Workspace

UNKNOWN = "unknown"

# Split only at newlines that end a sentence or precede a blank line, so line-wrapped headers stay in one paragraph.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*+\n)"
_WORD_BREAK = r"[^\p{L}\p{N}]+"
# Corpus paragraphs with these keywords may be licence notices, so they are excluded from the "unknown" examples.
_LEGAL_KEYWORD_PATTERN = (
    "(?i)licen[cs]|copy|rights|permi|public domain|proprietary|released under"
)
_TEMPERATURES = (0.35, 0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_BIASES = (-1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenceTrainingConfig:
    """Training data and hyperparameters for the licence classifier.

    Each notice and hard negative (`lookalikes`) is augmented into `variants` examples by random word dropout. The
    "unknown" class also gets a hash-based sample of up to `corpus_paragraphs` ordinary paragraphs. A quarter of the
    examples are held out for calibration.
    """

    notices: Mapping[str, Sequence[str]] = field(default_factory=lambda: NOTICES)
    lookalikes: Sequence[str] = LOOKALIKES
    variants: int = 24
    word_dropout: float = 0.08
    corpus_paragraphs: int = 2000
    regularisation: float = 1e-3


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated licence classifier whose size depends only on the notices and hard negatives.

    `weights` maps each n-gram to one coefficient per entry in `classes`, where the first class is "unknown".
    `templates` holds the licence family and normalised bigram weights of each standard notice.
    """

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: list[tuple[str, dict[str, float]]]


def fit_licence_model(
    documents: DataFrame,
    workspace: Workspace,
    config: LicenceTrainingConfig = LicenceTrainingConfig(),
) -> LicenceModel:
    """Train the classifier on the notices, sampling negatives from documents `(doc_id, text)`, which may be empty."""
    classes = [UNKNOWN, *config.notices]
    texts_by_class = [config.lookalikes, *config.notices.values()]
    labelled_texts = [
        (label, text)
        for label, class_texts in enumerate(texts_by_class)
        for text in class_texts
    ]
    seeds_df = _with_words(
        create_literal_df(
            documents.sparkSession, labelled_texts, "label int, paragraph string"
        )
    )
    seed_ngrams = _with_ngrams(seeds_df).select("label", "grams").collect()
    seed_ngrams = [
        (label, [ngram for ngram in ngrams if _is_feature(ngram)])
        for label, ngrams in seed_ngrams
    ]
    vocabulary = sorted({ngram for _, ngrams in seed_ngrams for ngram in ngrams})

    variants_df = seeds_df.withColumn(
        "variant", F.explode(F.sequence(F.lit(1), F.lit(config.variants)))
    )
    words_after_dropout = F.filter(
        "words",
        lambda _, position: uniform("paragraph", "variant", position)
        >= config.word_dropout,
    )
    examples_df = variants_df.select(
        "label",
        words_after_dropout.alias("words"),
        F.expr("variant % 4 = 0 AS calibrates"),
    ).union(
        _sample_corpus_paragraphs(documents, config.corpus_paragraphs).selectExpr(
            "0", "words", "pmod(lot, 4) = 0"
        )
    )
    vectoriser = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    examples_df = vectoriser.transform(
        workspace.stage(_with_ngrams(examples_df).drop("words").repartition(1))
    )

    estimator = LogisticRegression(
        family="multinomial",
        regParam=config.regularisation,
        standardization=False,
        tol=1e-4,
        maxIter=1000,
    )
    lr_model = estimator.fit(examples_df.filter("NOT calibrates"))
    if lr_model.summary.totalIterations >= estimator.getMaxIter():
        raise RuntimeError(
            "The licence classifier did not converge; raise its regularisation"
        )
    calibration_df = lr_model.transform(examples_df.filter("calibrates"))
    temperature, bias = _calibrate(
        calibration_df.select(
            "label", vector_to_array("rawPrediction").alias("margins")
        )
    )

    intercepts = lr_model.interceptVector.toArray() / temperature
    intercepts[0] += bias
    weights = dict(
        zip(vocabulary, (lr_model.coefficientMatrix.toArray().T / temperature).tolist())
    )
    templates = _build_templates(
        [(classes[label], ngrams) for label, ngrams in seed_ngrams if label]
    )
    return LicenceModel(classes, intercepts.tolist(), weights, templates)


def classify_paragraphs(
    documents: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return the paragraphs whose predicted class is a licence family with probability at least `min_probability`.

    All other paragraphs are treated as "unknown" and omitted. Output columns are `doc_id`, `text_key`, `paragraph_no`
    (zero-based), `family`, `probability`, `similarity` (the highest weighted coverage of any of the family's notices)
    and `confirmed` (whether `similarity` is at least `min_similarity`).
    """
    spark = documents.sparkSession
    feature_ids = {ngram: feature_id for feature_id, ngram in enumerate(model.weights)}
    vocabulary_df = create_literal_df(
        spark, list(feature_ids.items()), "gram string, feature int"
    )
    key_columns = ["doc_id", "text_key", "paragraph_no"]

    words_df = _with_words(_split_paragraphs(documents)).selectExpr(
        *key_columns, "words", "posexplode(words) AS (place, word)"
    )
    ngrams_df = words_df.selectExpr(
        *key_columns,
        "explode(array(word, concat(word, ' ', get(words, place + 1)))) AS gram",
    )
    features_df = (
        ngrams_df.join(F.broadcast(vocabulary_df), "gram")
        .select(*key_columns, "feature")
        .distinct()
    )
    paragraphs_df = aggregate(
        features_df, key_columns, features="sort_array(collect_list(feature))"
    )

    templates_by_family = {family: [] for family in model.classes}
    for family, ngram_weights in model.templates:
        templates_by_family[family].append(
            [
                {"feature": feature_ids[ngram], "share": weight}
                for ngram, weight in ngram_weights.items()
            ]
        )
    model_params_df = create_literal_df(
        spark,
        [
            (
                model.classes,
                model.intercepts,
                list(model.weights.values()),
                list(templates_by_family.values()),
            )
        ],
        """classes array<string>, intercepts array<double>, weights array<array<double>>,
           notices array<array<array<struct<feature int, share double>>>>""",
    )
    paragraphs_df = paragraphs_df.withColumn(
        "model", model_params_df.select(F.struct("*")).scalar()
    )
    margins_expr = "aggregate(features, model.intercepts, (sums, f) -> zip_with(sums, model.weights[f], (a, b) -> a + b))"
    scored_df = with_columns_no_pushdown(
        paragraphs_df, margins=margins_expr
    ).selectExpr(
        "*",
        "array_max(margins) AS top",
        "int(array_position(margins, top)) - 1 AS best",
        "model.classes[best] AS family",
        "1 / aggregate(margins, 0D, (total, margin) -> total + exp(margin - top)) AS probability",
    )
    coverage_expr = "aggregate(notice, 0D, (total, gram) -> total + if(array_contains(features, gram.feature), gram.share, 0))"
    similarity_expr = f"round(array_max(transform(model.notices[best], notice -> {coverage_expr})), 9) AS similarity"
    predictions_df = scored_df.filter(
        (F.col("family") != UNKNOWN) & (F.col("probability") >= min_probability)
    )
    similarity_df = predictions_df.selectExpr(
        *key_columns, "family", "probability", similarity_expr
    )
    return similarity_df.withColumn("confirmed", F.col("similarity") >= min_similarity)


def scan_licences(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """Return each row's `doc_id`, its `licence` with `probability` and `similarity`, and all confirmed `families`.

    The licence is the confirmed family with the highest similarity; ties go to the higher probability, then to the
    name that sorts last. If no family is confirmed, including for null and empty texts, the licence is "unknown" and
    the scores are null. `unconfirmed` counts paragraphs that were classified as notices but failed the similarity
    check. Texts are not truncated. Every input row produces one output row, including duplicates and rows with null
    IDs. Columns other than `doc_id` and `text` are ignored, and empty input produces an empty result.
    """
    licences_df = aggregate(
        classify_paragraphs(documents, model),
        ["doc_id", "text_key"],
        best="max(struct(similarity, probability, family)) FILTER (WHERE confirmed)",
        families="sort_array(collect_set(family) FILTER (WHERE confirmed))",
        unconfirmed="count_if(NOT confirmed)",
    )
    return lookup_join(
        documents.select("doc_id", text_key().alias("text_key")),
        licences_df,
        ["doc_id", "text_key"],
    ).selectExpr(
        "doc_id",
        f"coalesce(best.family, '{UNKNOWN}') AS licence",
        "best.probability",
        "best.similarity",
        "coalesce(families, array()) AS families",
        "coalesce(unconfirmed, 0) AS unconfirmed",
    )


def _split_paragraphs(documents: DataFrame) -> DataFrame:
    keyed_df = documents.select(
        "doc_id",
        text_key().alias("text_key"),
        F.split("text", PARAGRAPH_BREAK).alias("parts"),
    )
    return keyed_df.selectExpr(
        "doc_id", "text_key", "posexplode_outer(parts) AS (paragraph_no, paragraph)"
    )


def _with_words(paragraphs_df: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        paragraphs_df,
        words=f"array_remove(split(lower(paragraph), r'{_WORD_BREAK}'), '')",
    )


def _with_ngrams(paragraphs_df: DataFrame) -> DataFrame:
    bigrams_expr = "array_compact(transform(words, (word, place) -> concat(word, ' ', get(words, place + 1))))"
    return with_columns(paragraphs_df, grams=f"array_union(words, {bigrams_expr})")


def _is_feature(ngram: str) -> bool:
    return not set(ngram.split()).issubset(FUNCTION_WORDS)


def _build_templates(
    notices: list[tuple[str, list[str]]],
) -> list[tuple[str, dict[str, float]]]:
    """Weight each notice's bigrams by inverse family frequency, ignoring version numbers as non-discriminative."""
    family_counts = Counter(
        ngram
        for _, ngram in {
            (family, ngram) for family, ngrams in notices for ngram in ngrams
        }
    )
    templates = []
    for family, ngrams in notices:
        template_ngrams = [
            ngram
            for ngram in ngrams
            if " " in ngram and not any(map(str.isdigit, ngram.split()))
        ] or ngrams
        total_weight = sum(1 / family_counts[ngram] for ngram in template_ngrams)
        templates.append(
            (
                family,
                {
                    ngram: 1 / family_counts[ngram] / total_weight
                    for ngram in template_ngrams
                },
            )
        )
    return templates


def _sample_corpus_paragraphs(documents: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` paragraphs from about as many documents, adding `words` and a sampling hash `lot`."""
    documents = documents.select("doc_id", "text")
    paragraphs_df = _split_paragraphs(
        documents.filter(uniform("doc_id") * documents.count() < sample_size)
    )
    sample_df = (
        paragraphs_df.withColumn(
            "lot", F.xxhash64("doc_id", "text_key", "paragraph_no")
        )
        .orderBy("lot")
        .limit(sample_size)
    )
    return _with_words(
        sample_df.filter(~F.col("paragraph").rlike(_LEGAL_KEYWORD_PATTERN))
    )


def _calibrate(calibration_df: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and "unknown" class bias that minimise log loss on `(label, margins)` rows."""
    grid_df = calibration_df.withColumn(
        "temperature", F.explode(F.lit(list(_TEMPERATURES)))
    )
    grid_df = grid_df.withColumn("bias", F.explode(F.lit(list(_UNKNOWN_BIASES))))
    calibrated_margins_expr = "transform(margins, (margin, class) -> margin / temperature + if(class = 0, bias, 0))"
    grid_df = with_columns(grid_df, margins=calibrated_margins_expr)
    log_loss_expr = "sum(ln(aggregate(margins, 0D, (total, margin) -> total + exp(margin))) - margins[label])"
    best_params = (
        aggregate(grid_df, ["temperature", "bias"], loss=log_loss_expr)
        .orderBy("loss", "temperature", "bias")
        .first()
    )
    return best_params.temperature, best_params.bias
