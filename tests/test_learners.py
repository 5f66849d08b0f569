"""Tests that compare fitted models with reference optima and check their quality on held-out months."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobmill.models.learners import (
    ConvergenceError,
    LogisticLearner,
    LinearSVCLearner,
    TrainingSet,
)
from jobmill.models.support_regression import LinearSVRLearner
from jobmill.queries import prediction
from jobmill.queries import sql_fragments as sql
from jobmill.queries.vectors import cluster_job_vectors
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.samples import make_padded_vector, make_released_jobs, write_parquet

HELD_OUT_FILE = "23_06.parquet"


@pytest.fixture(scope="module")
def examples(data_dir) -> pd.DataFrame:
    return run_sql(f"FROM {sql.EXAMPLES} ORDER BY row_id", data_dir).to_pandas()


def write_archive(archive_dir, *jobs: dict) -> str:
    write_parquet(archive_dir / "job_archive.parquet", make_released_jobs(*jobs))
    return str(archive_dir)


def build_design_matrix(examples: pd.DataFrame) -> np.ndarray:
    return np.column_stack(
        [np.stack(examples.embedding).astype(np.float64), np.ones(len(examples))]
    )


def penalty(strength: float) -> np.ndarray:
    return np.diag([strength] * 384 + [0.0])


def result(query, spark, data_dir: str) -> pd.DataFrame:
    return query(spark, data_dir).toArrow().sort_by("row_id").to_pandas()


def test_linear_model_matches_closed_form_ridge_solution(spark, data_dir, examples):
    train, test = (examples[examples.split == split] for split in ("train", "test"))
    features = build_design_matrix(train)
    weights = np.linalg.solve(
        features.T @ features + penalty(1e-4 * len(train)), features.T @ train.watts
    )
    predicted = result(prediction.linear_node_power, spark, data_dir)
    assert predicted.row_id.tolist() == test.row_id.tolist()
    np.testing.assert_allclose(
        predicted.pred_watts, build_design_matrix(test) @ weights, rtol=1e-3
    )


def test_logistic_model_matches_newtons_method(spark, data_dir, examples):
    train, test = (examples[examples.split == split] for split in ("train", "test"))
    features = build_design_matrix(train)
    is_failed = (train.exit_state == "failed").to_numpy()
    weights = np.zeros(385)
    for _ in range(12):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probs * (1 - probs)) @ features + penalty(1)
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - is_failed) + penalty(1) @ weights
        )
    predicted = result(prediction.logistic_exit_state, spark, data_dir)
    np.testing.assert_allclose(
        predicted.fail_probability,
        1 / (1 + np.exp(-build_design_matrix(test) @ weights)),
        rtol=0.01,
    )


def test_logistic_fit_coalesces_small_partitions(spark):
    df = spark.range(4000).selectExpr(
        "array(id / 4e3) AS at", "if(id % 3 = 0, 'failed', 'completed') AS exit_state"
    )
    training_set = TrainingSet(df, "at", ("exit_state",))
    predictions_df = (
        LogisticLearner().fit(training_set, "exit_state").model.summary.predictions
    )
    assert (
        predictions_df.rdd.getNumPartitions()
        == 1
        < training_set.points.rdd.getNumPartitions()
    )


def test_svc_converges_to_zero_gradient_with_heavily_duplicated_point(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(300, 3))
    points[::3] = points[0]
    labels = np.sign(points[:, 0] + rng.normal(scale=0.5, size=300))
    table = pa.table(
        {
            "at": list(points),
            "pclass": np.where(labels > 0, "compute-bound", "memory-bound"),
        }
    )
    training_set = TrainingSet(spark.createDataFrame(table), "at", ("pclass",))
    model = (
        LinearSVCLearner(penalty=0.01, tolerance=1e-9).fit(training_set, "pclass").model
    )
    weights = model.coefficients.toArray()
    signed_slack = labels * np.maximum(
        1 - labels * (points @ weights + model.intercept), 0
    )
    np.testing.assert_allclose(
        [*(signed_slack @ points / 300), signed_slack.mean()],
        [*(0.01 * weights), 0],
        atol=1e-9,
    )
    with pytest.raises(ConvergenceError):
        LinearSVCLearner(most_steps=1).fit(training_set, "pclass")


def test_svr_objective_is_near_grid_search_minimum(spark):
    rng = np.random.default_rng(5)
    features = rng.integers(12, size=90) / 10
    minutes = (20 * features + rng.exponential(9, size=90)).astype(int)
    features[::3], minutes[::3] = 0.5, 17
    df = spark.createDataFrame(
        pa.table({"at": features[:, None].tolist(), "minutes": minutes})
    )

    def compute_objective(slope, intercept):
        errors = abs(
            minutes - np.multiply.outer(slope, features) - np.expand_dims(intercept, -1)
        )
        return np.maximum(errors - 0.1, 0).sum(axis=-1) + slope**2 / 2

    model = LinearSVRLearner().fit(df, "at", "minutes")
    assert (
        compute_objective(model.weights[0], model.intercept)
        <= 1.01 * compute_objective(*np.mgrid[0:25:0.1, 0:25:0.1]).min()
    )
    with pytest.raises(ConvergenceError, match="did not converge in 1 steps"):
        LinearSVRLearner(most_steps=1).fit(df, "at", "minutes")


def test_svr_query_objective_is_near_admm_minimum(spark, data_dir, examples):
    is_train = (examples.split == "train").to_numpy()
    vectors, vector_idx = np.unique(
        build_design_matrix(examples[is_train]), axis=0, return_inverse=True
    )
    minutes = examples.minutes[is_train].to_numpy()

    def compute_objective(weights):
        return (
            np.maximum(abs(minutes - (vectors @ weights)[vector_idx]) - 0.1, 0).sum()
            + weights @ penalty(0.5) @ weights
        )

    # Use ADMM as the reference because it is independent of the library's solver.
    solve_matrix = (
        np.linalg.inv((vectors.T * np.bincount(vector_idx)) @ vectors + penalty(20))
        @ vectors.T
    )
    residuals = multipliers = np.zeros(len(minutes))
    for _ in range(2000):
        admm_weights = solve_matrix @ np.bincount(
            vector_idx, minutes - residuals + multipliers
        )
        prox_input = minutes - (vectors @ admm_weights)[vector_idx] + multipliers
        multipliers = np.sign(prox_input) * np.clip(abs(prox_input) - 0.1, 0, 20)
        residuals = prox_input - multipliers

    predicted = result(prediction.svr_duration, spark, data_dir)
    assert predicted.row_id.tolist() == examples.row_id.tolist()
    features = build_design_matrix(examples)[:, :-1]
    coefs = np.linalg.lstsq(
        features - features[0],
        predicted.prediction - predicted.prediction[0],
        rcond=1e-9,
    )[0]
    assert compute_objective(
        np.append(coefs, predicted.prediction[0] - features[0] @ coefs)
    ) <= 1.01 * compute_objective(admm_weights)


@pytest.mark.parametrize(
    ("query", "target", "positive", "neutral", "least_area"),
    [
        (prediction.svm_pclass, "pclass", "compute-bound", 0.0, 0.7),
        (prediction.forest_exit_state, "exit_state", "failed", 0.5, 0.6),
        (prediction.boosted_pclass, "pclass", "compute-bound", 0.5, 0.75),
    ],
)
def test_classifier_meets_minimum_roc_auc(
    spark, data_dir, examples, query, target, positive, neutral, least_area
):
    predicted = result(query, spark, data_dir)
    assert predicted.row_id.tolist() == examples.row_id.tolist()
    assert ((predicted.prediction == positive) == (predicted.score > neutral)).all()
    for _, split_df in predicted.groupby("split"):
        pos_scores, neg_scores = (
            split_df.score[(split_df[target] == positive) == is_positive].to_numpy()
            for is_positive in (True, False)
        )
        assert np.mean(np.sign(pos_scores[:, None] - neg_scores) + 1) / 2 >= least_area


@pytest.mark.parametrize(
    ("query", "target", "power", "most_share"),
    [
        (prediction.forest_node_power, "watts", 2, 0.9),
        (prediction.boosted_duration, "minutes", 1, 0.95),
    ],
)
def test_regressor_outperforms_mean_baseline(
    spark, data_dir, query, target, power, most_share
):
    predicted = result(query, spark, data_dir)
    train_mean = predicted[target][predicted.split == "train"].mean()
    for _, split_df in predicted.groupby("split"):
        error, baseline_error = (
            np.mean(abs(split_df[target] - y_pred) ** power)
            for y_pred in (split_df.prediction, train_mean)
        )
        assert error <= most_share * baseline_error


def test_fit_is_independent_of_test_rows_row_order_and_partitioning(
    spark, tmp_path, configure
):
    rng = np.random.default_rng(2)
    train = [
        {
            "row_id": row_id,
            "embedding": rng.normal(size=384),
            "avgpcon": rng.uniform(20, 200),
        }
        for row_id in range(60)
    ]
    expected = prediction.forest_node_power(
        spark, write_archive(tmp_path / "a", *train)
    ).toArrow()
    configure({"spark.sql.shuffle.partitions": "3"})
    outlier = {
        "row_id": 99,
        "embedding": train[0]["embedding"],
        "avgpcon": 1e9,
        "file_name": HELD_OUT_FILE,
    }
    actual = prediction.forest_node_power(
        spark, write_archive(tmp_path / "b", outlier, *reversed(train))
    )
    assert_same_rows(actual.where("split = 'train'"), expected)


@pytest.mark.parametrize(
    "query", [prediction.linear_node_power, prediction.forest_node_power]
)
def test_single_training_vector_predicts_target_mean(spark, tmp_path, query):
    jobs = [
        {"embedding": make_padded_vector(1), "avgpcon": watts}
        for watts in (40.0, 60.0, float("nan"))
    ]
    archive_dir = write_archive(
        tmp_path,
        *jobs,
        {"embedding": make_padded_vector(2), "file_name": HELD_OUT_FILE},
    )
    assert collect_rows(query(spark, archive_dir))[-1][-1] == pytest.approx(50)


def test_no_predictions_for_single_class_or_empty_training_set(spark, tmp_path):
    held_out = {
        "embedding": make_padded_vector(2),
        "file_name": HELD_OUT_FILE,
        "exit_state": "failed",
    }
    single_class_dir = write_archive(
        tmp_path / "a", {"embedding": make_padded_vector(1)}, held_out
    )
    assert prediction.logistic_exit_state(spark, single_class_dir).isEmpty()
    assert prediction.boosted_duration(
        spark, write_archive(tmp_path / "b", held_out)
    ).isEmpty()
    assert prediction.svr_duration(spark, str(tmp_path / "b")).isEmpty()
    assert collect_rows(
        prediction.svr_duration(spark, single_class_dir), "prediction"
    ) == [(10,), (10,)]


def test_clustering_converges_and_reports_squared_distances(spark, data_dir):
    archive = (
        pq.read_table(f"{data_dir}/job_archive.parquet").sort_by("row_id").to_pandas()
    )
    vectors = np.stack(archive.embedding).astype(np.float64)
    assignments = result(cluster_job_vectors, spark, data_dir)
    cluster_ids, cluster_idx = np.unique(assignments.cluster_no, return_inverse=True)
    centroids = [
        vectors[assignments.cluster_no == cluster_id].mean(axis=0)
        for cluster_id in cluster_ids
    ]
    sq_distances = np.column_stack(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert set(cluster_ids) <= set(range(16))
    np.testing.assert_allclose(
        assignments.sq_distance,
        sq_distances[np.arange(len(vectors)), cluster_idx],
        atol=1e-6,
    )
    assert sq_distances.min(axis=1).sum() >= 0.99 * assignments.sq_distance.sum()
    assert (
        assignments.sq_distance.sum()
        <= 0.85 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_fewer_vectors_than_clusters(spark, tmp_path):
    archive_dir = write_archive(
        tmp_path, *({"embedding": make_padded_vector(value)} for value in (1, 1, 5))
    )
    assignments = result(cluster_job_vectors, spark, archive_dir)
    assert (
        assignments.cluster_no[0]
        == assignments.cluster_no[1]
        != assignments.cluster_no[2]
        and assignments.sq_distance.max() == 0
    )
