"""Per-group ordinary least squares regression for a small number of features."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    sqrt,
    try_divide,
    when,
)

from meterhouse.operators.joins import lookup_join
from meterhouse.sources.scratch import materialize

# A feature is treated as collinear if the other features leave less than this fraction of its variance unexplained.
COLLINEARITY_LIMIT = 1e-12

# A fit is treated as close if it leaves less than this fraction of the target's variance unexplained.
CLOSE_FIT_LIMIT = 1e-3


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Regress ``target`` on ``features`` with an intercept, per group. The target and features must not be null.

    Returns ``row_count``, ``intercept``, ``<feature>_coef`` and ``rmse``; all but the count are null if there is no
    unique solution. These are derived from moments aggregated in a single pass. That loses precision for the residuals
    of close fits, so if there are any, a second pass computes their residuals directly.
    """
    variables = [*features, target]
    n_features = len(features)
    pairs = combinations_with_replacement(range(n_features + 1), 2)
    moments = df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        *(avg(name).alias(f"mean_{name}") for name in variables),
        *(
            (F.min(name) < F.max(name)).alias(f"varies_{i}")
            for i, name in enumerate(features)
        ),
        *(
            covar_pop(variables[i], variables[j]).alias(f"cov_{i}_{j}")
            for i, j in pairs
        ),
    )

    coefficients = [f"{name}_coef" for name in features]
    columns = [*keys, "row_count", "intercept", *coefficients]
    variance = col(f"cov_{n_features}_{n_features}")
    mse = variance - _dot(
        coefficients, [f"cov_{i}_{n_features}" for i in range(n_features)]
    )
    fits = materialize(
        moments.withColumns(
            dict(zip(coefficients, _solve_coefficients(n_features), strict=True))
        )
        .withColumn(
            "intercept",
            col(f"mean_{target}")
            - _dot(coefficients, [f"mean_{name}" for name in features]),
        )
        .select(
            *columns,
            sqrt(mse).alias("rmse"),
            (mse < CLOSE_FIT_LIMIT * variance).alias("close"),
        )
    )

    residual = col(target) - col("intercept") - _dot(coefficients, features)
    close_fit_rows = lookup_join(
        df.select(*keys, *variables),
        fits.filter("close"),
        keys,
        "inner",
        nulls_match=True,
    )
    close_fits = close_fit_rows.groupBy(*columns).agg(
        sqrt(avg(residual * residual)).alias("rmse")
    )
    return fits.filter("close IS NOT TRUE").drop("close").unionByName(close_fits)


def _dot(left: Sequence[str], right: Sequence[str]) -> Column:
    return sum(col(x) * col(y) for x, y in zip(left, right, strict=True))


def _solve_coefficients(n_features: int) -> list[Column]:
    """Solve for the coefficients by Gauss-Jordan elimination. A covariance matrix needs no row swaps."""
    matrix = [
        [col(f"cov_{min(i, j)}_{max(i, j)}") for j in range(n_features + 1)]
        for i in range(n_features)
    ]
    is_full_rank = lit(True)
    for i in range(n_features):
        is_full_rank &= col(f"varies_{i}") & (
            matrix[i][i] > COLLINEARITY_LIMIT * col(f"cov_{i}_{i}")
        )
        pivot_row = [try_divide(cell, matrix[i][i]) for cell in matrix[i]]
        matrix = [
            [cell - row[i] * pivot for cell, pivot in zip(row, pivot_row, strict=True)]
            for row in matrix
        ]
        matrix[i] = pivot_row
    return [when(is_full_rank, row[n_features]) for row in matrix]
