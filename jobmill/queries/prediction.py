"""Queries that predict job outcomes for the archive's holdout months."""

from pyspark.sql import DataFrame, SparkSession

from jobmill.models import yardsticks
from jobmill.models.examples import (
    ENCODINGS,
    HAS_LABEL_NUMBERS,
    IS_TEST,
    IS_TRAIN,
    TARGETS,
    TEST_MONTHS,
    build_examples,
    file_month_predicate,
    compute_target_drift,
    count_unseen_values,
    with_label_numbers,
)
from jobmill.models.learners import (
    GBTLearner,
    RandomForestLearner,
    Learner,
    LogisticLearner,
    RidgeLearner,
    LinearSVCLearner,
    fit_and_predict,
)
from jobmill.models.metrics import class_report, error_report
from jobmill.models.neighbours import (
    NEARBY,
    PREDICTIONS,
    NeighbourIndex,
    mean,
    retraining_backtest,
)
from jobmill.models.support_regression import LinearSVRLearner
from jobmill.operators.label_maps import ORIGINAL_COLUMNS
from jobmill.plans.experiments import run_baselines
from jobmill.plans.label_store import LabelStore
from jobmill.plans.model_selection import predict_with_selected, select_models
from jobmill.queries import sql_fragments as sql
from jobmill.queries.labels import EXTEND_LABEL_MAPS_SQL
from jobmill.queries.tables import read_archive, read_table
from jobmill.schema import IDENTIFIERS
from jobmill.session import create_small_df
from jobmill.sources.dumps import conform_schema
from jobmill.storage.sinks import write_table
from jobmill.storage.workspace import Workspace


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_examples(read_archive(spark, data_dir))


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build examples from the archive with label-number features, four targets and an eleven-month holdout."""
    return _load_examples(spark, data_dir).select(
        "row_id", "file_month", "split", "jnam_no", "usr_no", "env_no", *TARGETS
    )


TRAINING_EXAMPLES_SQL = f"""
    SELECT row_id, file_month, split, jnam_no, usr_no, env_no, exit_state, pclass, watts, minutes FROM {sql.EXAMPLES}"""


def holdout_target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each target's distribution drift between the training and holdout months."""
    return compute_target_drift(_load_examples(spark, data_dir))


HOLDOUT_TARGET_DRIFT_SQL = f"""
    WITH counts AS (
        SELECT target, bucket, count(*) FILTER (split = 'train') AS train_rows,
            count(*) FILTER (split = 'test') AS test_rows
        FROM (
            SELECT split, exit_state, pclass, (watts::HUGEINT - (watts % 10 + 10) % 10)::VARCHAR AS watts,
                (minutes::HUGEINT - (minutes % 60 + 60) % 60)::VARCHAR AS minutes
            FROM {sql.EXAMPLES})
        UNPIVOT (bucket FOR target IN (exit_state, pclass, watts, minutes))
        GROUP BY ALL),
    shares AS (
        SELECT *, train_rows / sum(train_rows) OVER (PARTITION BY target) AS train_share,
            test_rows / sum(test_rows) OVER (PARTITION BY target) AS test_share
        FROM counts)
    SELECT *, sum(abs(train_share - test_share)) OVER (PARTITION BY target) / 2 AS drift
    FROM shares WHERE isfinite(train_share + test_share)"""


def holdout_unseen_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs with values unseen in training, and job IDs leaked across the split, per holdout month."""
    return count_unseen_values(_load_examples(spark, data_dir))


HOLDOUT_UNSEEN_VALUES_SQL = f"""
    WITH train AS MATERIALIZED (SELECT jid, usr, jnam, jobenv_req FROM {sql.TRAIN})
    SELECT file_month, count(*) AS test_rows,
        count(*) FILTER (usr NOT IN (SELECT usr FROM train)) AS unseen_user,
        count(*) FILTER (jnam NOT IN (SELECT jnam FROM train)) AS unseen_name,
        count(*) FILTER ([usr, jnam, jobenv_req] NOT IN (SELECT [usr, jnam, jobenv_req] FROM train)) AS unseen_triple,
        count(*) FILTER (jid IN (SELECT jid FROM train)) AS leaked_jid
    FROM {sql.TEST} GROUP BY file_month"""


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the per-user majority baseline for exit state and performance class."""
    return class_report(
        yardsticks.usual_classes(_load_examples(spark, data_dir)), ["target"]
    )


CLASS_METRICS_SQL = f"""
    WITH outcomes AS MATERIALIZED (
        SELECT split, usr_no, target, truth FROM {sql.EXAMPLES} UNPIVOT (truth FOR target IN (exit_state, pclass))),
    usual AS (
        SELECT target, usr_no, truth FROM outcomes WHERE split = 'train' GROUP BY target, truth, ROLLUP (usr_no)
        QUALIFY row_number() OVER (PARTITION BY target, usr_no ORDER BY count(*) DESC, truth) = 1),
    tests AS (
        SELECT target, outcomes.truth, coalesce(own.truth, common.truth) AS predicted
        FROM outcomes LEFT JOIN usual AS own USING (target, usr_no)
        JOIN (SELECT target, truth FROM usual WHERE usr_no IS NULL) AS common USING (target)
        WHERE split = 'test')
    FROM ({sql.classification_report_sql("tests", "target")})"""


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics of the overall-mean and per-user-mean baselines for node power and duration."""
    return error_report(
        yardsticks.mean_values(_load_examples(spark, data_dir)), ["target", "predictor"]
    )


REGRESSION_ERRORS_SQL = f"""
    SELECT target, predictor, count(*) AS test_rows, avg(abs(truth - predicted)) AS mae,
        avg((truth - predicted) ** 2) AS mse, avg(abs((truth - predicted) / truth)) FILTER (truth <> 0) AS mape,
        1 - mse / nullif(var_pop(truth), 0) AS r2
    FROM (
        SELECT split, target, truth,
            avg(truth) FILTER (split = 'train') OVER (PARTITION BY target) AS overall_mean,
            coalesce(avg(truth) FILTER (split = 'train') OVER (PARTITION BY target, usr_no), overall_mean) AS user_mean
        FROM {sql.EXAMPLES} UNPIVOT (truth FOR target IN (watts, minutes)))
    UNPIVOT (predicted FOR predictor IN (overall_mean, user_mean))
    WHERE split = 'test' GROUP BY target, predictor"""


def knn_label_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the four targets for each holdout job by k-NN vote (k=5) on label-number features."""
    examples_df = _load_examples(spark, data_dir)
    index = NeighbourIndex(examples_df.filter(IS_TRAIN), ENCODINGS["int_anon"])
    return index.predict(examples_df.filter(IS_TEST)).select("row_id", *PREDICTIONS)


KNN_LABEL_NUMBERS_SQL = f"SELECT row_id, COLUMNS('^pred_') FROM {sql.neighbour_votes_sql(sql.LABEL_NUMBER_VECTOR)}"


def predict_new_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcomes for the delta export's records by k-NN vote over the full archive.

    Only fields known at submission are used, so records are not cleaned. The stored label maps are extended to cover them.
    Records whose label numbers overflow a bigint get null predictions.
    """
    workspace = Workspace(spark)
    delta_df = conform_schema(
        read_table(spark, data_dir, "job_delta"), keep=["rec_no"]
    ).select("rec_no", *IDENTIFIERS)
    label_store = LabelStore(spark, workspace / "maps").create(
        read_table(spark, data_dir, "label_map")
    )
    labelled_df = label_store.extend(delta_df, workspace).labelled.drop(
        *ORIGINAL_COLUMNS
    )
    submitted_df = workspace.stage(with_label_numbers(labelled_df).distinct())
    index = NeighbourIndex(_load_examples(spark, data_dir), ENCODINGS["int_anon"])
    predictions_df = index.predict(submitted_df.filter(HAS_LABEL_NUMBERS))
    unscored_df = submitted_df.filter(f"NOT ({HAS_LABEL_NUMBERS})")
    return predictions_df.unionByName(unscored_df, allowMissingColumns=True).select(
        "rec_no", "jid", *PREDICTIONS
    )


_EXTENDED_MAPS = f"(FROM label_map UNION ALL BY NAME FROM ({EXTEND_LABEL_MAPS_SQL}))"
_OLD_AND_NEW_JOBS = f"""(
    SELECT * REPLACE ('train' AS split) FROM {sql.EXAMPLES}
    UNION ALL BY NAME
    SELECT rec_no AS row_id, 'test' AS split, 'new' AS file_month, {sql.LABEL_NUMBER_COLUMNS_SQL}
    FROM submitted WHERE list_count({sql.LABEL_NUMBER_VECTOR}) = 3)"""

PREDICT_NEW_JOBS_SQL = f"""
    WITH maps AS MATERIALIZED {_EXTENDED_MAPS},
        submitted AS MATERIALIZED (SELECT DISTINCT * FROM {sql.apply_label_maps_sql(sql.DELTA, "maps", "IS NOT DISTINCT FROM")})
    SELECT rec_no, jid, COLUMNS('^pred_')
    FROM submitted LEFT JOIN {sql.neighbour_votes_sql(sql.LABEL_NUMBER_VECTOR, examples=_OLD_AND_NEW_JOBS)} ON row_id = rec_no"""


def knn_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout job's outcomes with k-NN (k=5) on text embeddings, by both vote and mean."""
    examples_df = _load_examples(spark, data_dir)
    predictions_df = NeighbourIndex(examples_df.filter(IS_TRAIN), "embedding").predict(
        examples_df.filter(IS_TEST),
        nearest_id="neighbours[0].row_id",
        last_distance="sqrt(element_at(neighbours, -1).sq_distance)",
        mean_watts=mean("neighbours.watts"),
        mean_minutes=mean("neighbours.minutes"),
    )
    return predictions_df.select(
        "row_id",
        "nearest_id",
        "last_distance",
        *PREDICTIONS,
        "mean_watts",
        "mean_minutes",
    )


KNN_EMBEDDINGS_SQL = f"""
    SELECT row_id, nearest_id, last_distance, COLUMNS('^pred_'), mean_watts, mean_minutes
    FROM {sql.neighbour_votes_sql("embedding")}"""


def approx_nearest_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest training jobs for each holdout job, probing only nearby index cells."""
    examples_df = _load_examples(spark, data_dir)
    index = NeighbourIndex(
        examples_df.filter(IS_TRAIN), "embedding", carry=(), reach=NEARBY
    )
    neighbours_df = index.attach(examples_df.filter(IS_TEST), found="neighbours")
    return neighbours_df.selectExpr(
        "row_id", "posexplode(found) AS (rank, job)"
    ).selectExpr(
        "row_id",
        "rank + 1 AS place",
        "job.row_id AS neighbour_id",
        "sqrt(job.sq_distance) AS distance",
    )


def monthly_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the label-number k-NN model, retraining it before each holdout month."""
    return retraining_backtest(_load_examples(spark, data_dir), ENCODINGS["int_anon"])


MONTHLY_RETRAINING_BACKTEST_SQL = f"""
    SELECT file_month, (SELECT count(*) FROM {sql.EXAMPLES} WHERE file_month < votes.file_month) AS train_rows,
        {sql.VOTE_SCORES}
    FROM {sql.neighbour_votes_sql(sql.LABEL_NUMBER_VECTOR, "known.file_month < asked.file_month")} AS votes GROUP BY file_month"""


def baseline_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the k-NN baseline on three encodings and four targets, and write a report for each."""
    return run_baselines(
        read_archive(spark, data_dir), Workspace(spark) / "results"
    ).scores


BASELINE_EXPERIMENTS_SQL = sql.baseline_scores_sql(
    sql.EXAMPLES, sql.FEATURES_BY_ENCODING
)


def baseline_class_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report baseline precision, recall and F1 per encoding and class, since accuracy hides minority-class errors."""
    reports_df = run_baselines(
        read_archive(spark, data_dir), Workspace(spark) / "results"
    ).classes
    return reports_df.select(
        "encoding",
        "task",
        "class_name",
        "precision_score",
        "recall_score",
        "f1_score",
        "support",
    )


_CLASS_VOTES = " UNION ALL ".join(
    f"""SELECT '{encoding}' AS encoding, unnest(['ec', 'pclass']) AS task, unnest([exit_state, pclass]) AS truth,
        unnest([pred_exit_state, pred_pclass]) AS predicted FROM {sql.neighbour_votes_sql(features_expr)}"""
    for encoding, features_expr in sql.FEATURES_BY_ENCODING.items()
)

BASELINE_CLASS_REPORTS_SQL = sql.classification_report_sql(
    f"({_CLASS_VOTES})", "encoding, task"
)


def _fit_predict_on_embeddings(
    spark: SparkSession,
    data_dir: str,
    learner: Learner,
    target: str,
    rows: str = "true",
) -> DataFrame:
    examples_df = _load_examples(spark, data_dir).select(
        "row_id", "split", target, "embedding", "held_out"
    )
    predictions_df = fit_and_predict(
        learner,
        target,
        "embedding",
        examples_df.filter(IS_TRAIN),
        examples_df.filter(rows),
    )
    return predictions_df.drop("embedding", "held_out")


def logistic_exit_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout job's failure probability with logistic regression on text embeddings."""
    predictions_df = _fit_predict_on_embeddings(
        spark, data_dir, LogisticLearner(), "exit_state", IS_TEST
    )
    return predictions_df.selectExpr(
        "row_id", "exit_state", "score AS fail_probability"
    )


def linear_node_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout job's node power with ridge regression on text embeddings."""
    predictions_df = _fit_predict_on_embeddings(
        spark, data_dir, RidgeLearner(), "watts", IS_TEST
    )
    return predictions_df.selectExpr("row_id", "watts", "prediction AS pred_watts")


def svm_pclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each job's performance class with a linear SVM on text embeddings."""
    return _fit_predict_on_embeddings(spark, data_dir, LinearSVCLearner(), "pclass")


def forest_exit_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each job's exit state with a random forest on text embeddings."""
    return _fit_predict_on_embeddings(
        spark, data_dir, RandomForestLearner(), "exit_state"
    )


def forest_node_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each job's node power with a random forest on text embeddings."""
    return _fit_predict_on_embeddings(spark, data_dir, RandomForestLearner(), "watts")


def boosted_pclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each job's performance class with gradient-boosted trees on text embeddings."""
    return _fit_predict_on_embeddings(spark, data_dir, GBTLearner(), "pclass")


def boosted_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each job's duration in minutes with gradient-boosted trees on text embeddings."""
    return _fit_predict_on_embeddings(spark, data_dir, GBTLearner(), "minutes")


def svr_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each job's typical duration in minutes with linear support vector regression on text embeddings."""
    examples_df = _load_examples(spark, data_dir)
    model = LinearSVRLearner().fit(examples_df.filter(IS_TRAIN), "embedding", "minutes")
    if model is None:
        return create_small_df(
            spark, [], "row_id bigint, split string, minutes bigint, prediction double"
        )
    return examples_df.select(
        "row_id", "split", "minutes", model.prediction("embedding").alias("prediction")
    )


def select_outcome_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare naive baselines with k-NN, linear and tree models, and save the best per encoding and target."""
    return select_models(read_archive(spark, data_dir), Workspace(spark) / "selection")


def predict_with_selected_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcomes for holdout jobs as if newly submitted, using the best saved models for each encoding."""
    workspace = Workspace(spark)
    jobs_df = read_archive(spark, data_dir)
    if select_models(jobs_df, workspace / "selection").isEmpty():
        prediction_schema = "pred_exit_state string, pred_pclass string, pred_watts double, pred_minutes double"
        return create_small_df(
            spark, [], f"row_id bigint, encoding string, {prediction_schema}"
        )
    holdout_df = (
        with_label_numbers(jobs_df)
        .filter(file_month_predicate(TEST_MONTHS))
        .filter(HAS_LABEL_NUMBERS)
    )
    features_df = holdout_df.select(
        "row_id", "usr", "jnam", "jobenv_req", "embedding", "embedding_anon"
    )
    predictions_df = write_table(
        predict_with_selected(features_df, workspace / "selection"),
        workspace / "predictions",
    )
    return predictions_df.select("row_id", "encoding", *PREDICTIONS)
