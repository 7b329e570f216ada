"""Linear classifiers fitted by Newton's method, one distributed pass per step.

Newton's method is robust to unscaled or strongly correlated features. It converges in a few
passes where a first-order solver, such as MLlib's, needs hundreds.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.gaps import all_finite
from cohortwise.models.blocks import Block, TrainingBlocks
from cohortwise.runtime import create_literal_df
from cohortwise.stage import HasFeatures, HasLabel, declare_param

# Maps an (n_features, n_rows) array to an (n_basis_functions, n_rows) array.
Basis = Callable[[np.ndarray], np.ndarray]

MAX_PASSES = 200

_ROW_BATCH_SIZE = 8_192
_SUFFICIENT_DECREASE = 1e-4


class Loss(NamedTuple):
    """The loss ``softness * ln(1 + exp((target - m) / softness))`` of a signed margin ``m``.

    Target 0 and softness 1 give logistic loss. Target 1 gives hinge loss as softness approaches 0.
    """

    target: float
    softness: float


LOGISTIC_LOSS = Loss(0.0, 1.0)


def _compute_loss_derivatives(
    basis: Basis, loss: Loss, weights: np.ndarray, block: Block
) -> np.ndarray:
    """Return the block's loss, gradient and Hessian as one flat array. The intercept comes last."""
    value, gradient, hessian = 0.0, 0.0, 0.0
    for start in range(0, len(block.labels), _ROW_BATCH_SIZE):
        rows = slice(start, start + _ROW_BATCH_SIZE)
        sign = 2.0 * block.labels[rows] - 1
        sample_weight = block.weights[rows]
        x = np.vstack([basis(block.values[:, rows]), np.ones(len(sign))])
        violation = (loss.target - sign * (weights @ x)) / loss.softness
        sigmoid = 0.5 + 0.5 * np.tanh(violation / 2)
        value += loss.softness * (sample_weight @ np.logaddexp(0, violation))
        gradient -= x @ (sample_weight * sigmoid * sign)
        curvature = sample_weight * sigmoid * (1 - sigmoid) / loss.softness
        weighted_x = x.compress(curvature > 0, axis=1) * np.sqrt(
            curvature[curvature > 0]
        )
        hessian += weighted_x @ weighted_x.T
    return np.concatenate([[value], gradient, hessian.ravel()])


def minimise(
    blocks: TrainingBlocks,
    basis: Basis,
    loss: Loss,
    cost: float,
    penalised: Sequence[bool],
    start: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise half the squared L2 norm of the ``penalised`` weights plus ``cost`` * total loss.

    Stops once the predicted relative decrease is within ``tolerance``. Raises ``RuntimeError`` if
    that does not happen within ``MAX_PASSES``.
    """
    penalty = np.array(penalised, float)
    size = len(start)

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, float]:
        """Return the objective, the Newton step and the rate of decrease along that step."""
        sums = cost * blocks.total(
            partial(_compute_loss_derivatives, basis, loss, weights)
        )
        if not np.isfinite(sums).all():
            raise ValueError(
                "the features must be finite; fill or drop their gaps first"
            )
        gradient = sums[1 : size + 1] + penalty * weights
        hessian = sums[size + 1 :].reshape(size, size) + np.diag(
            np.maximum(penalty, 1e-6)
        )
        scale = np.sqrt(np.diag(hessian))
        step = (
            -np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
            / scale
        )
        return sums[0] + penalty @ weights**2 / 2, step, -gradient @ step

    weights, step_size = start, 1.0
    objective, step, decrease = evaluate(weights)
    for _ in range(MAX_PASSES):
        if step_size * decrease <= tolerance * (1 + objective):
            return weights + step_size * step
        trial = evaluate(weights + step_size * step)
        if trial[0] <= objective - _SUFFICIENT_DECREASE * step_size * decrease:
            weights, step_size = weights + step_size * step, 1.0
            objective, step, decrease = trial
        else:
            # Backtrack by quadratic interpolation, shrinking the step by at most a factor of 10.
            step_size *= max(
                step_size
                * decrease
                / (2 * (trial[0] - objective + step_size * decrease)),
                0.1,
            )
    raise RuntimeError(f"the fit did not converge in {MAX_PASSES} passes")


class LogisticModel(Model, HasFeatures):
    """Adds ``margin`` (log-odds), ``probability`` and ``prediction`` columns.

    All three are null if any feature is missing or non-finite.
    """

    coefficients = declare_param("coefficients", "one weight per feature")
    intercept = declare_param("intercept", "the constant term")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = (
            F.col(name) * w for name, w in zip(self["features"], self["coefficients"])
        )
        margin = F.when(
            all_finite(self["features"]), sum(terms, F.lit(self["intercept"]))
        )
        return (
            dataset.withColumn("margin", margin)
            .withColumn("probability", 1 / (1 + F.exp(-F.col("margin"))))
            .withColumn("prediction", (F.col("margin") > 0).cast("int"))
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return one (``term``, ``coefficient``) row per feature, plus one for the intercept."""
        rows = [
            *zip(self["features"], self["coefficients"]),
            ("intercept", self["intercept"]),
        ]
        return create_literal_df(spark, rows, "term string, coefficient double")


class LogisticRegression(Estimator, HasLabel):
    """L2 logistic regression on unscaled features. Unlike MLlib's it can penalise the intercept."""

    cost = declare_param(
        "cost", "the weight of the summed log-loss against the penalty"
    )
    penalise_intercept = declare_param(
        "penalise_intercept", "whether the intercept counts as a weight"
    )
    DEFAULTS = {"cost": 1.0, "penalise_intercept": True}

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        features = list(self["features"])
        penalised = [True] * len(features) + [self["penalise_intercept"]]
        weights = np.zeros(len(penalised))
        with TrainingBlocks(dataset, features, self["label"]) as blocks:
            if blocks.rows:
                weights = minimise(
                    blocks,
                    np.asarray,
                    LOGISTIC_LOSS,
                    self["cost"],
                    penalised,
                    weights,
                    1e-12,
                )
        *coefficients, intercept = weights.tolist()
        return LogisticModel(
            features=features, coefficients=coefficients, intercept=intercept
        )
