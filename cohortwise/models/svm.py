"""Kernel support vector classifiers that avoid computing the full kernel matrix.

A kernel matrix is quadratic in the row count. Instead, the kernel is expressed as a dot product of
a fixed number of basis functions, and a linear hinge-loss classifier with an unpenalised intercept
is fitted on all rows. The hinge loss is smoothed, with less smoothing in each phase of the fit.
"""

import math
from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.draws import random_long
from cohortwise.functions.gaps import all_finite, finite_or_null, null_to_nan
from cohortwise.models.blocks import TrainingBlocks
from cohortwise.models.linear import Basis, Loss, minimise
from cohortwise.operators.columns import to_long
from cohortwise.stage import HasFeatures, HasLabel, declare_param

# Limits the dimension of the Hessian that each pass aggregates.
MAX_BASIS_SIZE = 2_048

# (hinge softness, convergence tolerance) for each phase of the fit. A smoother hinge allows
# larger steps, so most of the convergence happens before the last phase.
_SMOOTHING_SCHEDULE = ((1.0, 1e-2), (0.1, 1e-4), (0.01, 1e-6), (0.001, 1e-6))

_MIN_RELATIVE_EIGENVALUE = 1e-9
_MIN_TASK_VALUES = 500_000


def _with_prediction(
    dataset: DataFrame, features: Sequence[str], margin: Column
) -> DataFrame:
    scored_df = dataset.withColumn("margin", F.when(all_finite(features), margin))
    return scored_df.withColumn("prediction", (F.col("margin") > 0).cast("int"))


class _KernelSvm(Estimator, HasLabel):
    """Base class for kernel SVMs, providing the kernel scale ``gamma`` and the hinge-loss fit."""

    cost = declare_param(
        "cost", "the weight of the summed hinge loss against the penalty"
    )
    gamma = declare_param(
        "gamma",
        "the kernel's scale; by default 1 / (features * variance of all values)",
    )
    DEFAULTS = {"cost": 1.0, "gamma": None}

    def _gamma(self, dataset: DataFrame) -> float:
        if self["gamma"] is not None:
            return self["gamma"]
        (variance,) = to_long(dataset, self["features"]).agg(F.var_pop("value")).first()
        return 1 / (len(self["features"]) * variance) if variance else 1.0

    def _fit_hinge(
        self, dataset: DataFrame, basis: Basis, size: int
    ) -> tuple[np.ndarray, float]:
        if size > MAX_BASIS_SIZE:
            raise ValueError(
                f"the kernel needs {size} basis functions, over {MAX_BASIS_SIZE}"
            )
        weights = np.zeros(size + 1)
        penalised = [True] * size + [False]
        features = self["features"]
        task_rows = _MIN_TASK_VALUES // (size + 1)
        with TrainingBlocks(
            dataset, features, self["label"], min_task_rows=task_rows
        ) as blocks:
            if not 0 < blocks.positives < blocks.rows:
                raise ValueError(
                    "a support vector classifier needs rows of both classes"
                )
            for softness, tolerance in _SMOOTHING_SCHEDULE:
                loss = Loss(1.0, softness)
                weights = minimise(
                    blocks, basis, loss, self["cost"], penalised, weights, tolerance
                )
        return weights[:-1], float(weights[-1])


class PolynomialModel(Model, HasFeatures):
    """Adds ``margin`` (a polynomial in the features) and ``prediction`` columns.

    Both are null if any feature is missing or non-finite.
    """

    monomials = declare_param(
        "monomials", "per term, the positions of the features that it multiplies"
    )
    coefficients = declare_param("coefficients", "one weight per term")
    intercept = declare_param("intercept", "the constant term")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature_cols = [F.col(name) for name in self["features"]]
        terms = (
            math.prod(
                (feature_cols[position] for position in monomial),
                start=F.lit(coefficient),
            )
            for monomial, coefficient in zip(self["monomials"], self["coefficients"])
        )
        return _with_prediction(
            dataset, self["features"], sum(terms, F.lit(self["intercept"]))
        )


def _scaled_monomials(
    monomials: np.ndarray, scales: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return scales[:, None] * values[monomials].prod(axis=1)


class PolynomialSvm(_KernelSvm):
    """SVM with kernel ``(gamma * x.z)^degree``, computed as a dot product of weighted monomials."""

    degree = declare_param("degree", "the degree of every term")
    DEFAULTS = _KernelSvm.DEFAULTS | {"degree": 3}

    def _fit(self, dataset: DataFrame) -> PolynomialModel:
        features = list(self["features"])
        degree = self["degree"]
        monomials = list(combinations_with_replacement(range(len(features)), degree))
        multinomial_coeffs = [
            math.factorial(degree)
            / math.prod(map(math.factorial, Counter(monomial).values()))
            for monomial in monomials
        ]
        scales = np.sqrt(self._gamma(dataset) ** degree * np.array(multinomial_coeffs))
        basis = partial(_scaled_monomials, np.array(monomials), scales)
        weights, intercept = self._fit_hinge(dataset, basis, len(monomials))
        return PolynomialModel(
            features=features,
            monomials=monomials,
            coefficients=(weights * scales).tolist(),
            intercept=intercept,
        )


def _sigmoid_basis(
    mixing: np.ndarray, landmarks: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return mixing @ np.tanh(landmarks @ values)


class SigmoidModel(Model, HasFeatures):
    """Adds ``margin`` (a weighted sum of kernel values) and ``prediction`` columns.

    Both are null if any feature is missing or non-finite.
    """

    landmarks = declare_param(
        "landmarks", "the points that rows are compared with, times gamma"
    )
    coefficients = declare_param("coefficients", "one weight per landmark")
    intercept = declare_param("intercept", "the constant term")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        coefficients = np.array(self["coefficients"])
        landmarks = np.array(self["landmarks"])

        @F.arrow_udf("double")
        def kernel_sum(*columns: pa.Array) -> pa.Array:
            return pa.array(_sigmoid_basis(coefficients, landmarks, np.stack(columns)))

        total = kernel_sum(
            *(null_to_nan(finite_or_null(F.col(name))) for name in self["features"])
        )
        return _with_prediction(dataset, self["features"], total + self["intercept"])


class SigmoidSvm(_KernelSvm):
    """SVM with kernel ``tanh(gamma * x.z)``, approximated from randomly sampled landmark rows.

    Uses the Nystrom method (Williams and Seeger, 2001). The kernel's negative eigenvalues leave the
    standard problem without a minimum, so absolute values are used (Loosli, Canu and Ong, 2016).
    """

    n_landmarks = declare_param(
        "n_landmarks", "the number of distinct rows that span the basis"
    )
    seed = declare_param("seed", "the seed that picks the landmarks")
    DEFAULTS = _KernelSvm.DEFAULTS | {"n_landmarks": 256, "seed": 0}

    def _fit(self, dataset: DataFrame) -> SigmoidModel:
        features = list(self["features"])
        gamma = self._gamma(dataset)
        distinct_df = dataset.select(*features).where(all_finite(features)).distinct()
        randomised_df = distinct_df.orderBy(
            random_long("landmark", self["seed"], *features)
        )
        points = np.array(randomised_df.take(self["n_landmarks"]), float).reshape(
            -1, len(features)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(np.tanh(gamma * points @ points.T))
        magnitudes = np.abs(eigenvalues)
        above_cutoff = magnitudes > _MIN_RELATIVE_EIGENVALUE * magnitudes.max(
            initial=0.0
        )
        projection = (
            eigenvectors[:, above_cutoff] / np.sqrt(magnitudes[above_cutoff])
        ).T
        basis = partial(_sigmoid_basis, projection, gamma * points)
        weights, intercept = self._fit_hinge(dataset, basis, len(projection))
        return SigmoidModel(
            features=features,
            landmarks=(gamma * points).tolist(),
            coefficients=(weights @ projection).tolist(),
            intercept=intercept,
        )
