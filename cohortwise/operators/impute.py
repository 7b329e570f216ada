"""Imputation by column statistic or k-nearest neighbours. Observed values are never changed."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.gaps import finite_or_null, is_finite
from cohortwise.operators.donors import with_donors
from cohortwise.operators.quantiles import DEFAULT_RANK_ERROR, approx_quantile, medians
from cohortwise.runtime import run_concurrently, materialise
from cohortwise.stage import Stage, StageWithTable, declare_param

FillValues = Mapping[str, float | None]

DEFAULT_N_DONORS = 3

_SINGLE_AGGREGATES = {
    "mean": lambda name: F.avg(finite_or_null(F.col(name)).cast("double")),
    "approx_median": lambda name: approx_quantile(name, 0.5, DEFAULT_RANK_ERROR),
}


def compute_fill_values(df: DataFrame, strategies: Mapping[str, str]) -> FillValues:
    """Compute each column's ``mean``, exact ``median`` or ``approx_median``.

    The fill value is None for a column with no observed values.
    """
    if unknown := set(strategies.values()) - {"median", *_SINGLE_AGGREGATES}:
        raise ValueError(f"unknown fill strategies: {', '.join(sorted(unknown))}")
    median_cols = [
        name for name, strategy in strategies.items() if strategy == "median"
    ]
    agg_exprs = [
        _SINGLE_AGGREGATES[strategy](name).alias(name)
        for name, strategy in strategies.items()
        if name not in median_cols
    ]
    fill_values = medians(df, median_cols) if median_cols else {}
    return fill_values | (df.agg(*agg_exprs).first().asDict() if agg_exprs else {})


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Fill missing values, casting the columns to double so fill values are never rounded."""
    return df.withColumns(
        {
            name: F.coalesce(finite_or_null(F.col(name)).cast("double"), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def impute(
    df: DataFrame, columns: Sequence[str], strategy: str = "median"
) -> DataFrame:
    """Impute each column's missing values with a statistic of that column in ``df``."""
    return fill_missing(df, compute_fill_values(df, dict.fromkeys(columns, strategy)))


class StatImputerModel(Model, Stage):
    """Imputes missing values with the fill values learned in training."""

    fills = declare_param("fills", "the fill value of each column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_missing(dataset, self["fills"])


class StatImputer(Estimator, Stage):
    """Learns fill values. Unlike MLlib's ``Imputer``, it uses exact medians and unrounded means."""

    strategies = declare_param(
        "strategies", "per column: mean, median or approx_median"
    )

    def _fit(self, dataset: DataFrame) -> StatImputerModel:
        return StatImputerModel(fills=compute_fill_values(dataset, self["strategies"]))


def get_donors(target: Column) -> Column:
    """Look up the donors for ``target`` in the ``donors`` column added by :func:`knn_impute`."""
    return F.try_element_at("donors", target)


def _mean_donor_value(donors: Column) -> Column:
    total = F.aggregate(donors["value"], F.lit(0.0), lambda acc, value: acc + value)
    return F.try_divide(total, F.size(donors))


def knn_impute(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    distance_columns: Sequence[str] | None = None,
    donors: DataFrame | None = None,
    k: int = DEFAULT_N_DONORS,
    approximate: bool = False,
    means: FillValues | None = None,
) -> DataFrame:
    """Impute each missing value with the mean of its ``k`` nearest donors.

    Donors come from ``donors`` (default: ``df``) and are identified by ``keys``. Distances use
    ``distance_columns`` (default: ``columns``) and never include imputed values. The ``donors``
    column added by :func:`~cohortwise.operators.donors.with_donors` records each donor and its
    value. If no donor matches, the mean of all donors is used; pass ``means`` if already computed.
    """
    donors = df if donors is None else donors
    matched_df, means = run_concurrently(
        df.sparkSession,
        lambda: with_donors(
            df, donors, keys, distance_columns or columns, columns, k, approximate
        ),
        lambda: means or compute_fill_values(donors, dict.fromkeys(columns, "mean")),
    )
    imputed_cols = {
        name: F.coalesce(
            finite_or_null(F.col(name)), _mean_donor_value(get_donors(F.lit(name)))
        )
        for name in columns
    }
    return fill_missing(matched_df.withColumns(imputed_cols), means)


class KnnImputerModel(Model, StageWithTable):
    """Imputes missing values from the nearest rows of the donor table saved with the model."""

    columns = declare_param(
        "columns", "the columns that are compared and filled, in order"
    )
    keys = declare_param("keys", "the columns that identify a donor and break ties")
    k = declare_param("k", "the number of donors for each gap")
    means = declare_param(
        "means", "the fill value of each column for a gap without donors"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        params = {name: self[name] for name in ("keys", "columns", "k", "means")}
        return knn_impute(dataset, donors=self.table, **params).select(dataset.columns)


class KnnImputer(Estimator, Stage):
    """Stores the training rows as donors. Rows transformed later are never used as donors."""

    columns = declare_param(
        "columns", "the columns that are compared and filled, in order"
    )
    keys = declare_param("keys", "the columns that identify a donor and break ties")
    k = declare_param("k", "the number of donors for each gap")
    DEFAULTS = {"k": DEFAULT_N_DONORS}

    def _fit(self, dataset: DataFrame) -> KnnImputerModel:
        columns = list(self["columns"])
        keys = list(self["keys"])
        donors = materialise(dataset.select(*keys, *columns))
        means = compute_fill_values(donors, dict.fromkeys(columns, "mean"))
        return KnnImputerModel(
            donors, columns=columns, keys=keys, k=self["k"], means=means
        )


def imputation_errors(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    distance_columns: Sequence[str],
    k: int = DEFAULT_N_DONORS,
) -> DataFrame:
    """Evaluate ``mean``, ``median`` and ``knn`` imputation against the observed values.

    ``knn`` is evaluated leave-one-out: each observed value is masked and estimated from other rows.
    Returns ``n``, ``mae`` and ``rmse`` per ``column_name`` and ``method``.
    """
    target = F.col("column_name")
    truth = F.col("truth")
    truth_structs = [
        F.struct(
            F.lit(name).alias("column_name"), F.col(name).cast("double").alias("truth")
        )
        for name in columns
    ]
    masked_df = (
        df.select(*keys, *distance_columns, F.inline(F.array(*truth_structs)))
        .where(is_finite(truth))
        .withColumns({name: F.when(target != name, F.col(name)) for name in columns})
    )
    # Request k + 1 donors, because the masked row is among its own donors.
    matched_df, means, median_values = run_concurrently(
        df.sparkSession,
        lambda: with_donors(masked_df, df, keys, distance_columns, columns, k + 1),
        lambda: compute_fill_values(df, dict.fromkeys(columns, "mean")),
        lambda: medians(df, columns),
    )
    other_donors = F.filter(
        get_donors(target), lambda entry: entry["donor"] != F.struct(*keys)
    )
    knn_estimate = _mean_donor_value(F.slice(other_donors, 1, k))

    metrics = []
    for name in columns:
        estimates = {
            "mean": F.lit(means[name]),
            "median": F.lit(median_values[name]),
            "knn": F.coalesce("nearby", F.lit(means[name])),
        }
        for method, estimate in estimates.items():
            error = F.when(target == name, estimate - truth)
            metrics.append(
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.lit(method).alias("method"),
                    F.count(error).alias("n"),
                    F.avg(F.abs(error)).alias("mae"),
                    F.sqrt(F.avg(error * error)).alias("rmse"),
                )
            )
    metrics_df = matched_df.withColumn("nearby", knn_estimate).agg(
        F.array(*metrics).alias("rows")
    )
    return metrics_df.select(F.inline("rows"))
