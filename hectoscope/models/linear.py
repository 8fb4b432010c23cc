"""Ordinary least squares regression computed with a single aggregation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.columns import column, quoted
from hectoscope.functions.frames import literal_frame

# Relative singular value cutoff below which the standardised features are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear regression model. ``r2`` is ``None`` if the target was constant."""

    intercept: float
    coefficients: dict[str, float]
    n_rows: int
    r2: float | None

    def prediction(self) -> Column:
        """Return an expression that computes the prediction from the feature columns."""
        terms = (column(name) * weight for name, weight in self.coefficients.items())
        return sum(terms, F.lit(self.intercept))

    @classmethod
    def from_frame(cls, coefficients_df: DataFrame) -> LinearModel:
        """Reconstruct a model from the output of :func:`build_coefficient_table`."""
        rows = coefficients_df.collect()
        weights = {row.term: row.coefficient for row in rows}
        return cls(weights.pop("intercept"), weights, rows[0].n_rows, rows[0].r2)


def build_coefficient_table(
    spark: SparkSession, models: Sequence[LinearModel]
) -> DataFrame:
    """Return one row per model term, or an empty DataFrame if there are no models."""
    rows = [
        (term, weight, model.n_rows, model.r2)
        for model in models
        for term, weight in {"intercept": model.intercept, **model.coefficients}.items()
    ]
    return literal_frame(
        spark, rows, term="string", coefficient="double", n_rows="bigint", r2="double"
    )


def fit_linear(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel | None:
    """Fit an ordinary least squares model with an intercept. Return ``None`` if ``df`` is empty."""
    return fit_linear_by(df.withColumn("_all", F.lit(0)), features, target, "_all").get(
        0
    )


def fit_linear_by(
    df: DataFrame, features: Sequence[str], target: str, group_col: str
) -> dict[object, LinearModel]:
    """Fit one model per value of the low-cardinality ``group_col`` in a single pass.

    Inputs must not be null. Spark computes the means and covariances, and only that small matrix is
    solved on the driver. If features are collinear or constant, the solution with the minimum-norm
    standardised weights is used.
    """
    exprs = [f"double({quoted(name)})" for name in [*features, target]]
    exploded_df = df.selectExpr(
        "*", f"posexplode(array({', '.join(exprs)})) AS (_i, _x)"
    )
    moments_df = exploded_df.groupBy(column(group_col).alias("key"), "_i").agg(
        F.count("*").alias("n"),
        F.avg("_x").alias("mean"),
        F.expr("min(_x) < max(_x) AS varies"),
        F.expr(
            f"array({', '.join(f'covar_pop(_x, {expr})' for expr in exprs)}) AS covariances"
        ),
    )
    moments_by_group = defaultdict(list)
    for row in sorted(moments_df.collect(), key=lambda row: row._i):
        moments_by_group[row.key].append(row)
    return {
        key: _solve_least_squares(rows, features)
        for key, rows in moments_by_group.items()
    }


def _solve_least_squares(
    moments: Sequence[Row], features: Sequence[str]
) -> LinearModel:
    mean = np.array([row.mean for row in moments])
    has_variance = np.array([row.varies for row in moments])
    covariance = np.array([row.covariances for row in moments]) * np.outer(
        has_variance, has_variance
    )
    if not np.isfinite(covariance).all():
        raise OverflowError("a linear model needs inputs whose squares are finite")
    scale = np.where(has_variance, np.sqrt(np.diag(covariance)), 1.0)
    correlation = covariance / np.outer(scale, scale)
    std_weights = np.linalg.lstsq(
        correlation[:-1, :-1], correlation[:-1, -1], _COLLINEARITY_TOLERANCE
    )[0]
    weights = std_weights * scale[-1] / scale[:-1]
    return LinearModel(
        intercept=float(mean[-1] - weights @ mean[:-1]),
        coefficients=dict(zip(features, weights.tolist())),
        n_rows=moments[0].n,
        r2=float(std_weights @ correlation[:-1, -1]) if has_variance[-1] else None,
    )
