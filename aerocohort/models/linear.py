"""Single-pass linear regression, correlation and ridge regression using mergeable moments."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    expr,
    get,
    greatest,
    least,
    lit,
    when,
)

from aerocohort.functions.numbers import MIN_SPREAD, has_variance


def fit_linear_regressions(
    df: DataFrame, keys: Sequence[str], x: str, y: str, *extra_aggs: Column
) -> DataFrame:
    """Fit a least-squares regression of column ``y`` on column ``x`` for each key.

    Returns ``points``, ``slope``, ``intercept``, ``rmse``, ``r_squared`` and any extra aggregates.
    Groups with constant ``x`` are dropped, and ``r_squared`` is null where ``y`` is constant.
    """
    slope = f"try_divide(covar_pop({x}, {y}), var_pop({x}))"
    residual_var = f"greatest(var_pop({y}) - {slope} * covar_pop({x}, {y}), 0D)"
    r_squared = when(
        has_variance(y), expr(f"1 - try_divide({residual_var}, var_pop({y}))")
    )
    return (
        df.groupBy(*keys)
        .agg(
            has_variance(x).alias("_sloped"),
            expr("count(*) AS points"),
            expr(f"{slope} AS slope"),
            expr(f"avg({y}) - {slope} * avg({x}) AS intercept"),
            expr(f"sqrt({residual_var}) AS rmse"),
            r_squared.alias("r_squared"),
            *extra_aggs,
        )
        .filter("_sloped")
        .drop("_sloped")
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are non-null.

    The result is null for fewer than three such rows, or if either column is constant over them.
    """
    names = sorted(columns)
    pairs = ", ".join(
        f"({a} AS i, {b} AS j)" for a, b in combinations(range(len(names)), 2)
    )
    values_df = df.select(array(*names).alias("values"))
    # Add a null row so that every pair appears in the result, even if the input is empty.
    null_row_df = df.sparkSession.range(1).select(lit(None).cast("array<double>"))
    pearson = expr("try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))")
    is_defined = (count("a") >= 3) & has_variance("a") & has_variance("b")
    return (
        values_df.union(null_row_df)
        .selectExpr("values", f"inline(array({pairs}))")
        .selectExpr(
            "i",
            "j",
            "nvl2(values[j], values[i], NULL) AS a",
            "nvl2(values[i], values[j], NULL) AS b",
        )
        .groupBy("i", "j")
        .agg(
            count("a").alias("pairs"),
            when(is_defined, greatest(least(pearson, lit(1)), lit(-1))).alias(
                "correlation"
            ),
        )
        .select(
            get(lit(names), "i").alias("column_a"),
            get(lit(names), "j").alias("column_b"),
            "pairs",
            "correlation",
        )
    )


class RidgeModel(NamedTuple):
    """A linear model on standardised features. Constant features have a coefficient of zero."""

    intercept: float
    coefficients: dict[str, float]
    means: dict[str, float]
    deviations: dict[str, float]

    def prediction(self) -> Column:
        """Build the prediction expression from the unscaled feature columns."""
        terms = (
            weight * (col(name) - self.means[name]) / self.deviations[name]
            for name, weight in self.coefficients.items()
            if weight
        )
        return sum(terms, lit(self.intercept))


def fit_ridge_models(
    df: DataFrame,
    group_col: str,
    feature_cols: Sequence[str],
    target_col: str,
    penalty: float,
) -> dict[int, RidgeModel]:
    """Fit one ridge model per group, minimising ``MSE + penalty * sum(coefficient**2)``.

    Spark computes each group's means and covariances, and the resulting small linear system is
    solved exactly on the driver.
    """
    columns = [*feature_cols, target_col]
    covariances = (
        covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2)
    )
    moments_df = df.groupBy(group_col).agg(
        array(*map(avg, columns)), array(*covariances)
    )
    models = {}
    for group, means, upper_triangle in sorted(moments_df.collect()):
        covariance = np.zeros((len(columns), len(columns)))
        covariance[np.triu_indices(len(columns))] = upper_triangle
        covariance += np.triu(covariance, 1).T
        stddevs = np.sqrt(np.diag(covariance)[:-1])
        scale = 1 / np.where(stddevs < MIN_SPREAD, np.inf, stddevs)
        gram = covariance[:-1, :-1] * np.outer(scale, scale) + penalty * np.eye(
            len(feature_cols)
        )
        coefficients = np.linalg.solve(gram, covariance[:-1, -1] * scale)
        models[group] = RidgeModel(
            intercept=means[-1],
            coefficients=dict(zip(feature_cols, coefficients.tolist())),
            means=dict(zip(feature_cols, means)),
            deviations=dict(zip(feature_cols, stddevs.tolist())),
        )
    return models
