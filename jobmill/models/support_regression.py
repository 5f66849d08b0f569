"""Linear support vector regression (not available in MLlib), solved by iteratively reweighted least squares.

The loss max(|r| - margin, 0) equals (|r - margin| + |r + margin|) / 2 - margin. Each iteration replaces both absolute
values with quadratic upper bounds and minimizes their sum. A single pass over the data yields that iteration's normal
equations, the current cost, and a dual lower bound on the optimal cost, which is used to certify convergence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmill.functions.identifiers import hash_vector
from jobmill.models.distances import as_matrix, in_slices
from jobmill.models.learners import ConvergenceError
from jobmill.operators.relational import aggregate, lookup_join, with_columns
from jobmill.storage.workspace import Workspace

# Integer targets are grouped into buckets of this width, with one row per point and bucket, to limit the row size.
_TARGETS_PER_ROW = 4096
# Floor on absolute residuals, as a fraction of the mean loss, so that no row gets an infinite weight.
_SMOOTHING = 1e-3


@dataclass(frozen=True)
class LinearModel:
    weights: list[float]
    intercept: float

    def prediction(self, point: str) -> Column:
        """Return the dot product of the weights and the SQL array expression `point`, plus the intercept."""
        terms = F.zip_with(
            F.expr(point),
            F.lit(np.array(self.weights)),
            lambda value, weight: value * weight,
        )
        return F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)


class _SolverState(NamedTuple):
    """Model parameters (weights, then intercept) and the residual floor used when reweighting."""

    parameters: np.ndarray
    smoothing: float


@dataclass(frozen=True)
class LinearSVRLearner:
    """Minimizes the total epsilon-insensitive loss (epsilon = `margin`) plus half the squared L2 norm of the weights.

    The fitted cost is within a relative `tolerance` of the optimum.
    """

    margin: float = 0.1
    tolerance: float = 0.009
    most_steps: int = 300

    def fit(self, rows: DataFrame, point: str, target: str) -> LinearModel | None:
        """Fit a model for an integer target, or return None if there are no rows."""
        with Workspace(rows.sparkSession) as workspace:
            points = workspace.stage(_group_targets_by_point(rows, point, target))
            num_rows, target_mean, target_std, num_features = rows.selectExpr(
                "count(*)",
                f"avg({target})",
                f"stddev_pop({target})",
                f"first(size({point}))",
            ).first()
            return (
                self._descend(
                    points,
                    num_rows,
                    np.append(np.zeros(num_features), target_mean),
                    target_std,
                )
                if num_rows
                else None
            )

    def _descend(
        self,
        points: DataFrame,
        num_rows: int,
        initial_params: np.ndarray,
        target_std: float,
    ) -> LinearModel:
        num_params, lower_bound = len(initial_params), 0.0
        penalty = np.diag(np.append(np.ones(num_params - 1), 0))
        previous = current = _SolverState(initial_params, target_std + self.margin)
        for _ in range(self.most_steps):
            partial_sums = points.mapInArrow(
                partial(self._sums, previous=previous, current=current),
                "sums array<double>",
            )
            sums = (
                partial_sums.select(Summarizer.sum(array_to_vector("sums")))
                .first()[0]
                .toArray()
            )
            loss, linear_terms, dual_moments, moments, gram = np.split(
                sums, np.cumsum([1, 2, 2 * num_params, num_params])
            )
            weights = current.parameters[:-1]
            cost = loss.item() + weights @ weights / 2
            lower_bound = max(
                lower_bound,
                _dual_bound(linear_terms, dual_moments.reshape(2, num_params)),
            )
            if cost <= (1 + self.tolerance) * lower_bound:
                return LinearModel(weights.tolist(), current.parameters[-1].item())
            solution = np.linalg.solve(
                gram.reshape(num_params, num_params) + penalty, moments
            )
            previous = current
            current = _SolverState(
                solution, max(current.smoothing / 3, _SMOOTHING * cost / num_rows)
            )
        raise ConvergenceError(
            f"Support vector regression did not converge in {self.most_steps} steps"
        )

    def _sums(
        self,
        batches: Iterator[pa.RecordBatch],
        previous: _SolverState,
        current: _SolverState,
    ) -> Iterator[pa.RecordBatch]:
        """Compute one partition's partial sums for the loss, the dual bound and the next normal equations."""
        total = 0
        for chunk in (
            chunk
            for batch in batches
            for chunk in in_slices(batch, len(current.parameters))
        ):
            design = np.column_stack(
                [as_matrix(chunk["point"]), np.ones(chunk.num_rows)]
            )
            point_idx = chunk["targets"].value_parent_indices().to_numpy()
            target, counts = (
                field.to_numpy().astype(np.float64)
                for field in chunk["targets"].flatten().flatten()
            )
            breakpoints = target + np.array([[-self.margin], [self.margin]])
            prev_residuals, residuals = (
                breakpoints - (design @ state.parameters)[point_idx]
                for state in (previous, current)
            )

            irls_weights = counts / 2 / np.maximum(abs(residuals), current.smoothing)
            # The gradients of the previous iteration's quadratic bounds at its solution approximate the dual solution.
            duals = (
                np.clip(
                    (
                        residuals
                        / 2
                        / np.maximum(abs(prev_residuals), previous.smoothing)
                    ).sum(axis=0),
                    -1,
                    1,
                )
                * counts
            )
            duals_by_sign = np.stack([np.maximum(duals, 0), np.minimum(duals, 0)])
            total += np.concatenate(
                [
                    [
                        counts
                        @ (np.maximum(residuals[0], 0) - np.minimum(residuals[1], 0))
                    ],
                    (duals_by_sign * breakpoints).sum(axis=1),
                    *(
                        np.bincount(point_idx, multipliers) @ design
                        for multipliers in duals_by_sign
                    ),
                    np.bincount(point_idx, (irls_weights * breakpoints).sum(axis=0))
                    @ design,
                    (
                        (design.T * np.bincount(point_idx, irls_weights.sum(axis=0)))
                        @ design
                    ).ravel(),
                ]
            )
        if np.ndim(total):
            yield pa.record_batch({"sums": [total]})


def _group_targets_by_point(rows: DataFrame, point: str, target: str) -> DataFrame:
    """Group by point and target bucket, collecting each target value and its row count into `targets`."""
    keyed_rows = with_columns(
        rows, key=hash_vector(point), stretch=f"{target} DIV {_TARGETS_PER_ROW}"
    )
    counts = aggregate(keyed_rows, ["key", "stretch", target], rows="count(*)")
    targets = aggregate(
        counts,
        ["key", "stretch"],
        targets=f"sort_array(collect_list(struct({target}, rows)))",
    )
    return lookup_join(
        targets,
        aggregate(keyed_rows, ["key"], point=f"first({point})").hint("merge"),
        ["key"],
    ).drop("key")


def _dual_bound(linear_terms: np.ndarray, dual_moments: np.ndarray) -> float:
    """Evaluate the dual objective after scaling down the positive and negative multipliers so they sum to zero."""
    multiplier_sums = abs(dual_moments[:, -1])
    if not multiplier_sums.all():
        return 0.0
    scales = multiplier_sums.min() / multiplier_sums
    linear_term = scales @ linear_terms
    weights = scales @ dual_moments[:, :-1]
    shrinkage = np.clip(linear_term / max(weights @ weights, np.finfo(float).eps), 0, 1)
    return shrinkage * linear_term - shrinkage**2 * (weights @ weights) / 2
