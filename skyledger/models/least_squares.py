"""Correlations and least-squares fits from sums of products, which Spark aggregates in one pass."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_pop, expr

from skyledger.operators.days import (
    get_latest_daily_records,
    value_at_day_offset,
    consecutive_lag,
)
from skyledger.schema import FEATURES, MAX_TEMP
from skyledger.session import create_small_dataframe

# A predictor is collinear if less than this fraction of its variance is unexplained by the others.
_COLLINEARITY_TOLERANCE = 1e-10


class _Moments(NamedTuple):
    """Mergeable sufficient statistics for least squares over rows without nulls.

    ``products`` is the Gram matrix of the constant 1 and the columns, which should be centred near zero.
    """

    products: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @staticmethod
    def aggregates(columns: Sequence[str]) -> list[Column]:
        products = ", ".join(
            f"sum({a} * {b})"
            for a, b in combinations_with_replacement(["1D", *columns], 2)
        )
        return [
            expr(f"array({products}) AS products"),
            array(*map(F.min, columns)).alias("lowest"),
            array(*map(F.max, columns)).alias("highest"),
        ]

    @classmethod
    def from_row(cls, row: Row) -> Self:
        upper = np.zeros((len(row.lowest) + 1,) * 2)
        upper[np.triu_indices_from(upper)] = [
            product or 0.0 for product in row.products
        ]
        return cls(
            upper + np.triu(upper, 1).T,
            np.array(row.lowest, float),
            np.array(row.highest, float),
        )

    def merged(self, other: Self) -> Self:
        mins = np.minimum(self.lowest, other.lowest)
        maxs = np.maximum(self.highest, other.highest)
        return _Moments(self.products + other.products, mins, maxs)

    @property
    def size(self) -> int:
        return int(self.products[0, 0])

    @property
    def varies(self) -> np.ndarray:
        return self.lowest < self.highest

    @property
    def means(self) -> np.ndarray:
        return self.products[0, 1:] / self.size

    @property
    def covariance(self) -> np.ndarray:
        return self.products[1:, 1:] / self.size - np.outer(self.means, self.means)

    def correlation(self, i: int, j: int) -> float | None:
        if not (self.varies[i] and self.varies[j]):
            return None
        covariance = self.covariance
        return float(covariance[i, j] / np.sqrt(covariance[i, i] * covariance[j, j]))

    def fit(self) -> tuple[float, np.ndarray]:
        """Regress the last column on the others and return the intercept and weights.

        If the solution is not unique, use the one whose standardised weights have minimum norm.
        """
        covariance = self.covariance
        scale = np.where(self.varies, np.diag(covariance), np.inf)[:-1] ** -0.5
        inverse = np.linalg.pinv(
            covariance[:-1, :-1] * np.outer(scale, scale),
            _COLLINEARITY_TOLERANCE,
            hermitian=True,
        )
        weights = scale * (inverse @ (scale * covariance[:-1, -1]))
        return self.means[-1] - weights @ self.means[:-1], weights

    def rmse(self, intercept: float, weights: np.ndarray) -> float:
        residual_coeffs = np.array([intercept, *weights, -1.0])
        return float(
            np.sqrt(
                max(residual_coeffs @ self.products @ residual_coeffs, 0.0) / self.size
            )
        )


def compute_correlations(
    features_df: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute pairwise Pearson correlations on ``build_centred_features`` output; null if a column is constant."""
    moments = _Moments.from_row(features_df.agg(*_Moments.aggregates(columns)).first())
    pairs = [
        (a, b, moments.size, moments.correlation(i, j))
        for (i, a), (j, b) in combinations(enumerate(columns), 2)
    ]
    schema = "feature_a string, feature_b string, row_count bigint, correlation double"
    return create_small_dataframe(features_df.sparkSession, pairs, schema)


def backtest(features_df: DataFrame, min_train_size: int = 100) -> DataFrame:
    """Run a yearly expanding-window backtest of a linear next-day forecast on ``build_centred_features`` output.

    One row of moments is collected per year and used both to score that year and to train for later years, so
    the examples are scanned only once.
    """
    # The rolling mean is a linear combination of three other features, so it cannot change a linear forecast.
    predictors = [name for name in FEATURES if name != "temp_rolling_3"]
    yearly_moments = (
        get_latest_daily_records(features_df, predictors)
        .withColumn("target", value_at_day_offset(MAX_TEMP, 1))
        .where("target IS NOT NULL")
        .groupBy(expr("year(date_add(date, 1)) AS year"))
        .agg(*_Moments.aggregates([*predictors, "target"]))
    )
    baseline_weights = np.eye(len(predictors))[predictors.index(MAX_TEMP)]
    scores, train = [], None
    for row in sorted(yearly_moments.collect(), key=lambda row: row.year):
        test = _Moments.from_row(row)
        if train and train.size >= min_train_size:
            scores.append(
                (
                    row.year,
                    train.size,
                    test.size,
                    test.rmse(*train.fit()),
                    test.rmse(0.0, baseline_weights),
                )
            )
        train = train.merged(test) if train else test
    schema = "year int, train_examples bigint, test_examples bigint, rmse double, baseline_rmse double"
    return create_small_dataframe(features_df.sparkSession, scores, schema)


def city_lag_models(days: DataFrame, min_examples: int = 30) -> DataFrame:
    """Fit a least-squares AR(2) model per city on ``get_daily_temperatures`` output; null if not unique.

    With two predictors the normal equations have a closed form, so all cities are fitted in one aggregation.
    """
    columns = [MAX_TEMP, "lag_1", "lag_2"]
    pairs = combinations_with_replacement(enumerate(columns), 2)
    moments = (
        days.withColumns({f"lag_{n}": consecutive_lag(MAX_TEMP, n) for n in (1, 2)})
        .where("lag_2 IS NOT NULL")
        .groupBy("city")
        .agg(
            count("*").alias("examples"),
            array(*map(avg, columns)).alias("means"),
            expr("min(lag_1) < max(lag_1) AND min(lag_2) < max(lag_2) AS lags_vary"),
            *[covar_pop(a, b).alias(f"cov_{i}_{j}") for (i, a), (j, b) in pairs],
        )
        .where(f"examples >= {min_examples}")
    )
    determinant = "cov_1_1 * cov_2_2 - cov_1_2 * cov_1_2"
    is_solvable = (
        f"lags_vary AND {determinant} > {_COLLINEARITY_TOLERANCE} * cov_1_1 * cov_2_2"
    )
    return (
        moments.selectExpr(
            "*", f"CASE WHEN {is_solvable} THEN {determinant} END AS determinant"
        )
        .selectExpr(
            "*",
            "(cov_0_1 * cov_2_2 - cov_0_2 * cov_1_2) / determinant AS weight_lag_1",
            "(cov_0_2 * cov_1_1 - cov_0_1 * cov_1_2) / determinant AS weight_lag_2",
        )
        .selectExpr(
            "city",
            "examples",
            "means[0] - weight_lag_1 * means[1] - weight_lag_2 * means[2] AS intercept",
            "weight_lag_1",
            "weight_lag_2",
            "sqrt(abs(cov_0_0 - weight_lag_1 * cov_0_1 - weight_lag_2 * cov_0_2)) AS rmse",
        )
    )
