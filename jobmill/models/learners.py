"""Linear, random forest and gradient-boosted models, fitted with MLlib on deduplicated feature vectors (points)."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmill.models.examples import CLASSIFICATION_TARGETS
from jobmill.models.points import split_rows_and_points, join_points
from jobmill.operators.relational import aggregate, with_columns
from jobmill.storage.workspace import checkpoint

SEED = 20210301

_TREE_SETTINGS = {"maxBins": 32, "seed": SEED, "weightCol": "weight"}

# Use few partitions for small inputs, and cap the partition size for large ones.
_FEWEST_POINTS_PER_TASK = 512
_MOST_POINTS_PER_TASK = 32_768
_TASKS_BETWEEN = 16

_MAX_ITERATIONS = 2000
_STEP_SIZES = tuple(0.5**exponent for exponent in range(10))
_PRIOR_ROWS, _PRIOR_WEIGHT = 32, 1e-3


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""


def require_converged(model_name: str, iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        raise ConvergenceError(
            f"{model_name} did not converge in {max_iterations} iterations"
        )


def with_feature_vector(rows: DataFrame, point: str) -> DataFrame:
    """Add a `features` column by converting the SQL array expression `point` to an MLlib vector."""
    return rows.withColumn("features", array_to_vector(F.expr(point)))


def _target_sum_expr(target: str) -> str:
    if target in CLASSIFICATION_TARGETS:
        return f"count_if({target} = '{CLASSIFICATION_TARGETS[target][1]}')"
    return f"sum(double({target}))"


class TrainingSet:
    """Training rows aggregated by distinct point, with the row count as `weight` and the sum of each target.

    Squared, logistic and hinge loss have the same minimum over these weighted points as over the original rows, and
    each optimizer pass is cheaper by a factor of the rows per point. For a classification target, the sum is the count
    of positive rows. Ordering and partitioning depend only on the data, so a seeded fit draws the same samples on any
    cluster. If `points` from `split_rows_and_points` is passed, `rows` does not need to contain the vectors.
    """

    def __init__(
        self,
        rows: DataFrame,
        point: str,
        targets: tuple[str, ...] = (),
        points: DataFrame | None = None,
    ):
        sum_exprs = {target: _target_sum_expr(target) for target in targets}
        keyed_rows, points = split_rows_and_points(rows, point, points)
        weighted_points = checkpoint(
            join_points(
                aggregate(keyed_rows, ["key"], weight="count(*)", **sum_exprs), points
            )
        )
        self._totals = aggregate(
            weighted_points,
            [],
            size="count(*)",
            rows="sum(weight)",
            **{target: f"sum({target})" for target in targets},
        ).first()
        self.size, self.rows = self._totals.size, self._totals.rows or 0
        num_partitions = max(
            1,
            min(self.size // _FEWEST_POINTS_PER_TASK, _TASKS_BETWEEN),
            math.ceil(self.size / _MOST_POINTS_PER_TASK),
        )
        partitioned = weighted_points.repartition(
            num_partitions, "key"
        ).sortWithinPartitions("key")
        self.points = checkpoint(
            with_feature_vector(partitioned, "point").drop("point")
        )

    def can_teach(self, target: str) -> bool:
        """Return whether the training set is non-empty and, for a classification target, contains both classes."""
        return self.rows > 0 and (
            target not in CLASSIFICATION_TARGETS or 0 < self._totals[target] < self.rows
        )

    def labelled(self, target: str) -> DataFrame:
        """Return (`features`, `label`, `weight`) rows: each point with its mean target, or once per observed class."""
        if target in CLASSIFICATION_TARGETS:
            per_class_expr = (
                f"stack(2, 0D, weight - {target}, 1D, {target}) AS (label, weight)"
            )
            return self.points.selectExpr("features", per_class_expr).filter(
                "weight > 0"
            )
        return self.points.selectExpr(
            "features", f"{target} / weight AS label", "weight"
        )

    def with_prior(self, target: str) -> DataFrame:
        """Return the labelled points plus low-weight rows, all at one point, holding the global mean or class priors.

        This keeps bootstrap samples non-empty even when there are very few points.
        """
        mean = self._totals[target] / self.rows
        prior_expr = (
            f"stack(2, 0D, 1 - {mean}D, 1D, {mean}D)"
            if target in CLASSIFICATION_TARGETS
            else f"stack(1, {mean}D, 1D)"
        )
        copies = (
            self.points.orderBy("key")
            .limit(1)
            .selectExpr("features", f"explode(sequence(1, {_PRIOR_ROWS}))")
        )
        prior = copies.selectExpr("features", f"{prior_expr} AS (label, weight)")
        return self.labelled(target).union(
            with_columns(prior, weight=f"weight * {_PRIOR_WEIGHT}D")
        )


@dataclass(frozen=True)
class Predictor:
    """A fitted model for a single target."""

    target: str
    model: Model

    @classmethod
    def load(cls, target: str, path: str) -> "Predictor":
        return cls(target, PipelineModel.load(path).stages[0])

    def save(self, path: str) -> None:
        """Save the model as a single-stage pipeline so it can be loaded without knowing its class."""
        PipelineModel([self.model]).save(path)

    def predict(self, rows: DataFrame, output_column: str = "prediction") -> DataFrame:
        """Add a prediction from each row's `features`, plus the positive-class `score` for classification targets.

        The score is a probability, or a signed margin if the model does not output probabilities.
        """
        predictions = self.model.transform(rows)
        if self.target not in CLASSIFICATION_TARGETS:
            return predictions.withColumnRenamed("prediction", output_column)
        if self.model.hasParam("probabilityCol"):
            score = vector_to_array(F.col("probability"))[1]
            threshold = 0.5
        else:
            score, threshold = F.col("prediction"), 0
        scored = predictions.withColumn("score", score).drop(
            "rawPrediction", "probability", "prediction"
        )
        negative, positive = CLASSIFICATION_TARGETS[self.target]
        return with_columns(
            scored,
            **{output_column: f"if(score > {threshold}, '{positive}', '{negative}')"},
        )


class Learner(ABC):
    """A learning algorithm and its hyperparameters. Tree learners fit a classifier or regressor based on the target."""

    def fit(self, training: TrainingSet, target: str) -> Predictor:
        return Predictor(target, self._model(training, target))

    @abstractmethod
    def _model(self, training: TrainingSet, target: str) -> Model: ...


@dataclass(frozen=True)
class LogisticLearner(Learner):
    """Minimizes the total log loss plus `penalty` times half the squared L2 norm of the weights."""

    penalty: float = 1.0
    tolerance: float = 1e-8

    def _model(self, training: TrainingSet, target: str) -> Model:
        estimator = LogisticRegression(
            regParam=self.penalty / training.rows,
            standardization=False,
            tol=self.tolerance,
            maxIter=_MAX_ITERATIONS,
            weightCol="weight",
        )
        # The fit runs many cheap iterations, so task scheduling overhead would dominate with small partitions.
        num_partitions = math.ceil(training.size / _MOST_POINTS_PER_TASK)
        model = estimator.fit(training.labelled(target).coalesce(num_partitions))
        require_converged(
            "The logistic model", model.summary.totalIterations, _MAX_ITERATIONS
        )
        return model


@dataclass(frozen=True)
class RidgeLearner(Learner):
    """Minimizes the mean squared error plus `penalty` times the squared L2 norm of the weights."""

    penalty: float = 1e-4

    def _model(self, training: TrainingSet, target: str) -> Model:
        return _fit_ridge(training.labelled(target), self.penalty * training.rows)


@dataclass(frozen=True)
class LinearSVCLearner(Learner):
    """Minimizes the mean squared hinge loss plus `penalty` times the squared L2 norm of the weights.

    Each Newton step is a ridge fit on the points inside the margin, followed by a line search. This converges in a few
    steps (Chapelle, "Training a Support Vector Machine in the Primal", 2007), whereas MLlib's `LinearSVC` takes
    hundreds of passes if one point has a large share of the weight.
    """

    penalty: float = 1e-3
    tolerance: float = 1e-2
    most_steps: int = 50

    def _model(self, training: TrainingSet, target: str) -> Model:
        penalty = self.penalty * training.rows
        signed_points, weights = (
            with_columns(training.labelled(target), label="2 * label - 1", output="0D"),
            0.0,
        )
        for _ in range(self.most_steps):
            model = _fit_ridge(signed_points.filter("label * output < 1"), penalty)
            direction = (
                np.append(model.coefficients.toArray(), model.intercept) - weights
            )
            if np.linalg.norm(direction) <= self.tolerance * np.linalg.norm(
                weights + direction
            ):
                return model
            predictions = model.transform(signed_points)
            output_exprs = {
                step_size: f"output + {step_size}D * (prediction - output)"
                for step_size in _STEP_SIZES
            }
            loss_exprs = (
                f"sum(weight * pow(greatest(1 - label * ({expr}), 0), 2))"
                for expr in output_exprs.values()
            )
            # Skip zero-loss steps: the optimum has points inside the margin, and the next fit requires some.
            _, step_size = min(
                (
                    loss
                    + penalty * np.sum((weights + step_size * direction)[:-1] ** 2),
                    step_size,
                )
                for step_size, loss in zip(
                    output_exprs, predictions.selectExpr(*loss_exprs).first()
                )
                if loss > 0
            )
            weights = weights + step_size * direction
            signed_points = checkpoint(
                with_columns(predictions, output=output_exprs[step_size]).drop(
                    "prediction"
                )
            )
        raise ConvergenceError(
            f"The support vector model did not converge in {self.most_steps} steps"
        )


def _fit_ridge(labelled_points: DataFrame, penalty: float) -> LinearRegressionModel:
    """Minimize the sum of squared errors plus `penalty` times the squared L2 norm of the weights, in two passes."""
    weight_sum, label_sum, label_sq_sum = aggregate(
        labelled_points,
        [],
        weight="sum(weight)",
        total="sum(weight * label)",
        squares="sum(weight * label * label)",
    ).first()
    label_std = math.sqrt(
        max(label_sq_sum / weight_sum - (label_sum / weight_sum) ** 2, 0)
    )
    # MLlib averages the error and divides the penalty by the standard deviation of the labels.
    reg_param = penalty / weight_sum * label_std
    return LinearRegression(
        regParam=reg_param,
        standardization=False,
        solver="normal",
        tol=1e-12,
        maxIter=_MAX_ITERATIONS,
        weightCol="weight",
    ).fit(labelled_points)


@dataclass(frozen=True)
class RandomForestLearner(Learner):
    """A random forest that trains each tree on a bootstrap sample of the points."""

    trees: int = 40
    depth: int = 6

    def _model(self, training: TrainingSet, target: str) -> Model:
        estimator_cls = (
            RandomForestClassifier
            if target in CLASSIFICATION_TARGETS
            else RandomForestRegressor
        )
        forest = estimator_cls(
            numTrees=self.trees,
            maxDepth=self.depth,
            featureSubsetStrategy="sqrt",
            **_TREE_SETTINGS,
        )
        return forest.fit(training.with_prior(target))


@dataclass(frozen=True)
class GBTLearner(Learner):
    """Gradient-boosted trees."""

    trees: int = 10
    depth: int = 4
    step: float = 0.3

    def fit_until_no_gain(
        self, training: TrainingSet, validation: TrainingSet, target: str
    ) -> Predictor:
        """Fit up to `trees` trees, stopping early when a tree improves the `validation` loss by less than 1%."""
        combined = with_columns(training.labelled(target), validates="false").union(
            with_columns(validation.labelled(target), validates="true")
        )
        return Predictor(
            target,
            self._estimator(target)
            .setValidationIndicatorCol("validates")
            .fit(combined),
        )

    def _model(self, training: TrainingSet, target: str) -> Model:
        return self._estimator(target).fit(training.labelled(target))

    def _estimator(self, target: str) -> GBTClassifier | GBTRegressor:
        estimator_cls = (
            GBTClassifier if target in CLASSIFICATION_TARGETS else GBTRegressor
        )
        return estimator_cls(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.step,
            **_TREE_SETTINGS,
        )


def fit_and_predict(
    learner: Learner, target: str, point: str, train_rows: DataFrame, rows: DataFrame
) -> DataFrame:
    """Fit on `train_rows` and score `rows` with `Predictor.predict`. The result is empty if no model can be fitted."""
    training = TrainingSet(train_rows, point, (target,))
    if training.can_teach(target):
        return (
            learner.fit(training, target)
            .predict(with_feature_vector(rows, point))
            .drop("features")
        )
    if target in CLASSIFICATION_TARGETS:
        return with_columns(
            rows.filter("false"), score="double(NULL)", prediction="string(NULL)"
        )
    return with_columns(rows.filter("false"), prediction="double(NULL)")
