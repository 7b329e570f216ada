"""Gaussian and complement naive Bayes, fitted in one aggregation and scored with one expression."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.gaps import all_finite, null_to_nan
from cohortwise.operators.columns import to_long
from cohortwise.runtime import collect_bounded, create_literal_df
from cohortwise.stage import HasFeatures, HasLabel, declare_param

MAX_CLASSES = 1_000
VARIANCE_SMOOTHING = 1e-9

# Values are clipped to this magnitude so that their squares stay finite.
_MAX_DISTANCE = 1e100

# Above this many terms (one per class and feature), the SQL expression is too large for the JVM to
# compile efficiently.
_MAX_SQL_TERMS = 100


def _best_class(classes: Sequence, scores: Column) -> Column:
    """Return the class with the highest score, or the first such class on a tie."""
    best_position = F.array_position(scores, F.array_max(scores)).cast("int")
    return F.get(F.lit(list(classes)), best_position - 1)


def class_moments(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute count, mean and variance per class and feature ``position``. Supports streaming."""
    value = null_to_nan(F.col("value"))
    return (
        to_long(df, features, [label])
        .groupBy(F.col(label).alias("class"), "position")
        .agg(
            F.count("*").alias("n"),
            F.avg(value).alias("mean"),
            F.var_pop(value).alias("variance"),
        )
    )


class GaussianModel(Model, HasFeatures):
    """Adds ``prediction`` and the posterior ``probability`` of class 1.

    Both are null for rows with a missing or non-finite feature.
    """

    classes = declare_param("classes", "the labels, ascending")
    counts = declare_param("counts", "the training rows of each class")
    means = declare_param("means", "per class, the mean of each feature")
    variances = declare_param(
        "variances", "per class, the smoothed variance of each feature"
    )

    @classmethod
    def from_moments(
        cls, moments: DataFrame, features: Sequence[str]
    ) -> "GaussianModel":
        """Build a model from the output of :func:`class_moments`."""
        limit = MAX_CLASSES * len(features)
        rows = sorted(
            collect_bounded(moments, limit, "combinations of class and feature")
        )
        stats = np.array([row[2:] for row in rows], float).reshape(-1, len(features), 3)
        if not np.isfinite(stats).all():
            raise ValueError(
                "the features must be finite; fill or drop their gaps first"
            )
        counts, means, variances = np.moveaxis(stats, -1, 0)
        priors = counts / np.maximum(counts.sum(axis=0), 1)
        total_variances = (
            priors * (variances + (means - (priors * means).sum(axis=0)) ** 2)
        ).sum(axis=0)
        return cls(
            features=list(features),
            classes=[row["class"] for row in rows[:: len(features)]],
            counts=[row["n"] for row in rows[:: len(features)]],
            means=means.tolist(),
            variances=(variances + VARIANCE_SMOOTHING * total_variances.max()).tolist(),
        )

    def parameter_table(self, spark: SparkSession, label: str) -> DataFrame:
        """Return the fitted parameters, one row per class and feature. Classes must be integers."""
        total = sum(self["counts"])
        per_class = zip(
            self["classes"], self["counts"], self["means"], self["variances"]
        )
        rows = [
            (class_label, feature, count, count / total, mean, variance)
            for class_label, count, means, variances in per_class
            for feature, mean, variance in zip(self["features"], means, variances)
        ]
        stats_schema = "n bigint, prior double, mean double, variance double"
        return create_literal_df(
            spark, rows, f"`{label}` int, feature string, {stats_schema}"
        )

    def _log_joints(self, feature_exprs: Sequence[str]) -> Column:
        """Return the joint log-likelihood of each class, up to a constant shared by all classes.

        ``feature_exprs`` are the features as SQL expressions. A variance is 0 only if every feature
        is constant, in which case the priors determine the result.
        """
        means = np.array(self["means"])
        variances = np.array(self["variances"])
        weights = np.divide(
            0.5, variances, out=np.zeros_like(variances), where=variances > 0
        )
        log_variances = np.log(
            variances, out=np.zeros_like(variances), where=variances > 0
        )
        constants = np.log(self["counts"]) - log_variances.sum(axis=1) / 2

        if means.size > _MAX_SQL_TERMS:

            @F.arrow_udf("array<double>")
            def log_joints(rows: pa.Array) -> pa.Array:
                x = rows.flatten().to_numpy().reshape(len(rows), -1)
                squares = [
                    np.einsum("ij,j", (x - m) ** 2, w) for m, w in zip(means, weights)
                ]
                scores = (constants - np.column_stack(squares)).ravel()
                return pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1) * len(means), scores
                )

            return log_joints(F.expr(f"array({', '.join(feature_exprs)})"))

        class_scores = []
        for constant, *class_params in zip(
            constants.tolist(), means.tolist(), weights.tolist()
        ):
            squares = (
                f"pow({x} - {m!r}D, 2) * {w!r}D"
                for x, m, w in zip(feature_exprs, *class_params)
            )
            class_scores.append(F.expr(" - ".join([f"{constant!r}D", *squares])))
        return F.array(*class_scores)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self["features"]
        classes = list(self["classes"])
        if not classes:
            null = F.lit(None)
            return dataset.withColumns(
                {"probability": null.cast("double"), "prediction": null.cast("int")}
            )
        clipped = [
            f"greatest(least(`{name}`, {_MAX_DISTANCE}D), -{_MAX_DISTANCE}D)"
            for name in features
        ]
        scores = F.col("_scores")
        if 1 in classes:
            positive_score = scores[classes.index(1)]
            probability = 1 / sum(
                F.exp(scores[i] - positive_score) for i in range(len(classes))
            )
        else:
            probability = F.when(scores.isNotNull(), 0.0)
        return (
            dataset.withColumn(
                "_scores", F.when(all_finite(features), self._log_joints(clipped))
            )
            .withColumns(
                {"probability": probability, "prediction": _best_class(classes, scores)}
            )
            .drop("_scores")
        )


class GaussianNaiveBayes(Estimator, HasLabel):
    """Multiclass naive Bayes with independent Gaussian features and class frequencies as priors.

    Each variance is smoothed by adding ``VARIANCE_SMOOTHING`` times the largest overall feature
    variance.
    """

    def _fit(self, dataset: DataFrame) -> GaussianModel:
        moments = class_moments(dataset, self["features"], self["label"])
        return GaussianModel.from_moments(moments, self["features"])


def all_non_negative(features: Sequence[str]) -> Column:
    """Check that all features are finite and non-negative, as complement naive Bayes requires."""
    return (all_finite(features) & (F.array_min(F.array(*features)) >= 0)).eqNullSafe(
        True
    )


class ComplementModel(Model, HasFeatures):
    """Adds ``score_0``, ``score_1`` and ``prediction``, which is 0 on a tie.

    All three are null for rows with a missing or non-finite feature.
    """

    weights = declare_param(
        "weights", "for classes 0 and 1, the weight of each feature"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self["features"]
        scores = {
            f"score_{class_label}": F.when(
                all_finite(features),
                sum(F.col(name) * w for name, w in zip(features, weights)),
            )
            for class_label, weights in enumerate(self["weights"])
        }
        prediction = (F.col("score_1") > F.col("score_0")).cast("int")
        return dataset.withColumns(scores).withColumn("prediction", prediction)


class ComplementNaiveBayes(Estimator, HasLabel):
    """Scores each class by how poorly a row matches its complement (Rennie et al., 2003).

    The label must be 0 or 1. Features are treated as counts, so rows must satisfy
    :func:`all_non_negative`.
    """

    smoothing = declare_param("smoothing", "what is added to the sum of each feature")
    skip_unfit = declare_param(
        "skip_unfit", "whether other rows are left out instead of failing the fit"
    )
    DEFAULTS = {"smoothing": 1.0, "skip_unfit": False}

    def _fit(self, dataset: DataFrame) -> ComplementModel:
        features = list(self["features"])
        label = F.col(self["label"])

        def sum_complement(class_label: int) -> Column:
            values = (
                F.when(label != class_label, F.col(name).cast("double"))
                for name in features
            )
            return F.array(*(F.coalesce(F.sum(value), F.lit(0.0)) for value in values))

        if self["skip_unfit"]:
            dataset = dataset.where(all_non_negative(features))
        invalid_count = F.count_if(~all_non_negative(features))
        n_invalid, *sums = dataset.agg(
            invalid_count, sum_complement(0), sum_complement(1)
        ).first()
        if n_invalid:
            raise ValueError(f"{n_invalid} rows have a negative or missing feature")
        smoothed_sums = np.array(sums) + self["smoothing"]
        weights = -np.log(smoothed_sums / smoothed_sums.sum(axis=1, keepdims=True))
        return ComplementModel(features=features, weights=weights.tolist())
