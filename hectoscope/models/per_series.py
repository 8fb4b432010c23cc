"""Lightweight per-series models, fitted across a whole panel using column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import quoted
from hectoscope.operators.panel import Panel

SMOOTHING_FACTORS = tuple(tenths / 10 for tenths in range(1, 10))

# Relative tolerance for comparing sums of squared errors. Ties go to the smaller smoothing factor.
SMOOTHING_TIE_TOLERANCE = 1e-9


def fit_ridge_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    target: str,
    penalty: float,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Fit a ridge regression without an intercept per group, using its ``n`` rows with no nulls.

    ``weights`` has one entry per feature. ``carry`` lists additional aggregates, computed over all
    rows in the group. The normal equations are aggregated in Spark and solved by Gaussian
    elimination, which needs no pivoting because a positive penalty makes them positive definite.
    """
    n_features = len(features)
    cols = [quoted(name) for name in [*features, target]]
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in cols)
    matrix_exprs = (
        f"sum(if({is_complete}, {cols[i]} * {cols[j]}, 0)) + {penalty if i == j else 0}D AS _m{i}_{j}"
        for i in range(n_features)
        for j in range(i, n_features + 1)
    )
    matrix_df = df.groupBy(*map(quoted, group_cols)).agg(
        F.expr(f"count_if({is_complete}) AS n"), *carry, *map(F.expr, matrix_exprs)
    )
    output_cols = [
        quoted(name) for name in matrix_df.columns if not name.startswith("_m")
    ]
    for pivot in range(n_features - 1):
        matrix_df = matrix_df.withColumns(
            {
                f"_m{i}_{j}": F.expr(
                    f"_m{i}_{j} - try_divide(_m{pivot}_{i}, _m{pivot}_{pivot}) * _m{pivot}_{j}"
                )
                for i in range(pivot + 1, n_features)
                for j in range(i, n_features + 1)
            }
        )
    for i in reversed(range(n_features)):
        solved_terms = "".join(
            f" - _m{i}_{j} * _w{j}" for j in range(i + 1, n_features)
        )
        matrix_df = matrix_df.selectExpr(
            "*",
            f"nvl(try_divide(_m{i}_{n_features}{solved_terms}, _m{i}_{i}), 0) AS _w{i}",
        )
    return matrix_df.selectExpr(
        *output_cols,
        f"array({', '.join(f'_w{i}' for i in range(n_features))}) AS weights",
    )


def exponential_smoothing(df: DataFrame, panel: Panel, value_col: str) -> DataFrame:
    """Smooth each series using the ``alpha`` with the lowest one-step-ahead squared error.

    Returns ``last_period``, ``n_periods``, ``alpha``, the sum of squared errors ``sse`` and the
    final ``level``. Each series is collected into one array, bounded by the number of periods.
    """
    entity_cols = list(map(quoted, panel.entity))
    period_col = quoted(panel.period)
    points_expr = (
        f"collect_list(struct({period_col} AS period, {quoted(value_col)} AS value))"
    )
    series_df = df.groupBy(*entity_cols).agg(
        F.max(period_col).alias("last_period"),
        F.expr(f"sort_array({points_expr}).value AS series"),
    )
    fits_expr = f"""transform(array({", ".join(f"{alpha}D" for alpha in SMOOTHING_FACTORS)}), alpha ->
        aggregate(series, struct(alpha AS alpha, 0D AS sse, series[0] AS level), (fit, value) ->
            struct(
                fit.alpha AS alpha,
                fit.sse + (value - fit.level) * (value - fit.level) AS sse,
                fit.level + alpha * (value - fit.level) AS level)))"""
    best_fit_expr = f"filter(fits, fit -> fit.sse <= array_min(fits.sse) * (1 + {SMOOTHING_TIE_TOLERANCE}))[0]"
    return (
        series_df.selectExpr(
            *entity_cols,
            "last_period",
            "size(series) AS n_periods",
            f"{fits_expr} AS fits",
        )
        .selectExpr("* EXCEPT (fits)", f"{best_fit_expr} AS best")
        .select(*entity_cols, "last_period", "n_periods", "best.*")
    )
