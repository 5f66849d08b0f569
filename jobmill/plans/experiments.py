"""Nearest-neighbour baseline experiments for every input encoding and job outcome."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmill.models.examples import (
    CLASSIFICATION_TARGETS,
    ENCODINGS,
    HAS_TARGETS,
    IS_TEST,
    IS_TRAIN,
    REGRESSION_TARGETS,
    TARGETS,
    TEST_MONTHS,
    build_examples,
    choose_encodings,
    require_encodings,
    with_targets,
)
from jobmill.models.metrics import class_report, error_report
from jobmill.models.neighbours import DEFAULT_NEIGHBOURS, PREDICTIONS, NeighbourIndex
from jobmill.models.points import split_rows_and_points
from jobmill.operators.ordering import with_ordered_row_number
from jobmill.operators.relational import with_columns
from jobmill.session import run_concurrently
from jobmill.storage.sinks import write_table
from jobmill.storage.workspace import Workspace, checkpoint

# Reports name each task after the log column from which its target derives.
TASKS = {
    "exit_state": "ec",
    "pclass": "pclass",
    "watts": "avgpcon",
    "minutes": "duration",
}

_EXPERIMENT_KEYS = ("encoding", "task")


@dataclass(frozen=True)
class BaselineResults:
    """Classification reports (`classes`), regression reports (`errors`) and summary `scores` per encoding and task."""

    classes: DataFrame
    errors: DataFrame
    scores: DataFrame


def run_baselines(
    release: DataFrame,
    output_dir: str,
    test_months: Sequence[str] = TEST_MONTHS,
    encodings: Sequence[str] | None = None,
) -> BaselineResults:
    """Predict the held-out months from the others, and write a report per encoding and task under `output_dir`.

    An encoding that the release does not support raises an error if listed in `encodings`; by default it is skipped
    with a warning. All four tasks share one neighbour search per encoding.
    """
    encodings = choose_encodings(release, encodings)
    examples = build_examples(release, test_months, encodings)
    train = examples.filter(IS_TRAIN)
    test = examples.filter(IS_TEST)
    train_rows, *prediction_dfs = run_concurrently(
        release.sparkSession,
        train.count,
        *(partial(_predict_outcomes, train, test, encoding) for encoding in encodings),
    )
    return _write_baseline_reports(prediction_dfs, train_rows, output_dir)


def score_dataset(dataset: DataFrame, output_dir: str) -> BaselineResults:
    """Predict a published dataset's test split from its train split using `embedding`, and write a report per task.

    Pseudonym labels are not used, so no salt or label maps are needed. Distance ties are broken by arrival time and
    then by target values. The scores include `skipped_rows`, the number of rows missing a target.
    """
    if "split" not in dataset.columns:
        raise ValueError("The dataset has no split column")
    require_encodings(dataset, ["sb"])
    jobs = with_targets(dataset)
    is_train, is_test = (
        f"split = '{split}' AND {HAS_TARGETS}" for split in ("train", "test")
    )
    total, train_rows, test_rows = jobs.selectExpr(
        "count(*)", f"count_if({is_train})", f"count_if({is_test})"
    ).first()

    order_cols = ("adt", *TARGETS)
    rank_expr = f"row_number() OVER (PARTITION BY key ORDER BY {', '.join(order_cols)})"
    keyed, points = split_rows_and_points(jobs.filter(is_train), "embedding")
    candidates = with_columns(keyed.select(*order_cols, "key"), place=rank_expr)
    with Workspace(dataset.sparkSession) as workspace:
        candidates = workspace.stage(
            candidates.filter(f"place <= {DEFAULT_NEIGHBOURS}").withColumn(
                "side", F.lit(0)
            )
        )
        train = with_ordered_row_number(
            candidates, ["side"], order_cols, "row_id", workspace
        )
        results = _write_baseline_reports(
            [_predict_outcomes(train, jobs.filter(is_test), "sb", points)],
            train_rows,
            output_dir,
        )
    return replace(
        results,
        scores=with_columns(
            results.scores, skipped_rows=f"{total - train_rows - test_rows}L"
        ),
    )


def _write_baseline_reports(
    prediction_dfs: Sequence[DataFrame], train_rows: int, output_dir: str
) -> BaselineResults:
    spark = prediction_dfs[0].sparkSession
    predictions = reduce(DataFrame.union, prediction_dfs)
    reports = {
        "classes": class_report(
            _unpivot_predictions(predictions, CLASSIFICATION_TARGETS), _EXPERIMENT_KEYS
        ),
        "errors": error_report(
            _unpivot_predictions(predictions, REGRESSION_TARGETS), _EXPERIMENT_KEYS
        ),
    }
    classes, errors = run_concurrently(
        spark,
        *(
            partial(write_table, df, f"{output_dir}/{name}", _EXPERIMENT_KEYS)
            for name, df in reports.items()
        ),
    )

    def select_score(
        report: DataFrame, metric: str, score_col: str, test_rows_col: str
    ) -> DataFrame:
        count_exprs = (f"{train_rows}L AS train_rows", f"{test_rows_col} AS test_rows")
        return report.selectExpr(
            *_EXPERIMENT_KEYS,
            f"'{metric}' AS metric",
            f"{score_col} AS score",
            *count_exprs,
        )

    accuracies = select_score(
        classes.filter("class_name = 'accuracy'"), "accuracy", "recall_score", "support"
    )
    return BaselineResults(
        classes,
        errors,
        accuracies.union(select_score(errors, "mae", "mae", "test_rows")),
    )


def _predict_outcomes(
    train: DataFrame, test: DataFrame, encoding: str, points: DataFrame | None = None
) -> DataFrame:
    predictions = NeighbourIndex(train, ENCODINGS[encoding], points=points).predict(
        test
    )
    return checkpoint(
        predictions.selectExpr(f"'{encoding}' AS encoding", *TARGETS, *PREDICTIONS)
    )


def _unpivot_predictions(predictions: DataFrame, targets: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(
        f"'{TASKS[target]}', {target}, pred_{target}" for target in targets
    )
    return predictions.selectExpr(
        "encoding", f"stack({len(targets)}, {stack_args}) AS (task, truth, predicted)"
    )
