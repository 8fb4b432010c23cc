"""Tests for the baseline models against brute-force NumPy implementations on the same data."""

from __future__ import annotations

from math import inf

import numpy as np
import pandas as pd
import pytest

from hectoscope.definitions import sql_definition
from hectoscope.functions.frames import literal_frame
from hectoscope.models.clustering import Clustering
from hectoscope.models.linear import LinearModel, fit_linear
from hectoscope.plans import baselines
from hectoscope.plans.baselines import LINEAR_FEATURES
from hectoscope.plans.features import MONTHLY_LAGS, TARGET
from hectoscope.sources.commits import current_folder
from tests.support import assert_rows, beer_sales, month_range, run_sql, write_source


def table(source_dir, name):
    rows = run_sql(source_dir, sql_definition(name)).to_pandas()
    return rows.sort_values(["id_cliente", "id_periodo"])


def complete_rows(source_dir):
    panel = table(source_dir, "beer_panel")
    panel["known_at"] = panel.groupby("id_cliente").id_periodo.shift(-6)
    return panel.dropna(subset=[*LINEAR_FEATURES, TARGET])


def design_matrix(rows):
    return np.column_stack([np.ones(len(rows)), rows[list(LINEAR_FEATURES)]])


def least_squares(rows):
    return np.linalg.lstsq(design_matrix(rows), rows[TARGET])[0]


def test_linear_model_matches_least_squares_and_is_saved(spark, awkward, tmp_path):
    rows = complete_rows(awkward)
    weights = least_squares(rows)
    r2 = 1 - np.var(rows[TARGET] - design_matrix(rows) @ weights) / np.var(rows[TARGET])
    terms = baselines.growth_linear_model(spark, awkward, str(tmp_path))
    names = ["intercept", *LINEAR_FEATURES]
    assert_rows(terms, [(name, w, len(rows), r2) for name, w in zip(names, weights)])
    saved = LinearModel.from_frame(
        spark.read.parquet(current_folder(spark, str(tmp_path)))
    )
    assert saved.coefficients == pytest.approx(dict(zip(LINEAR_FEATURES, weights[1:])))


def test_fit_linear_handles_collinear_and_constant_features(spark):
    rows = [(x, 2.0 * x, 0.1, 3.0 * x + 1, 0.7) for x in (0.0, 1.0, 2.5, 7.0)]
    df = literal_frame(
        spark, rows, **dict.fromkeys(["a", "b", "c", "y", "flat"], "double")
    )
    model = fit_linear(df, ["a", "b", "c"], "y")
    assert_rows(df.select(model.prediction()), [(row[3],) for row in rows])
    assert model.r2 == pytest.approx(1)
    constant_fit = fit_linear(df, ["a"], "flat")
    assert (constant_fit.r2, constant_fit.coefficients, constant_fit.intercept) == (
        None,
        {"a": 0},
        pytest.approx(0.7),
    )


def test_backtest_trains_only_on_targets_known_at_cutoff(spark, awkward):
    rows, expected = complete_rows(awkward), []
    cutoffs = (201906, 202201, 202306, 202412)
    for cutoff in cutoffs:
        train = rows[rows.known_at <= cutoff]
        test = rows[rows.id_periodo.isin(month_range(cutoff, 7)[1:])]
        metrics = (None, None, None)
        if len(train) >= 50 and len(test):
            errors = test[TARGET] - design_matrix(test) @ least_squares(train)
            metrics = (
                errors.abs().mean(),
                np.sqrt((errors**2).mean()),
                test[TARGET].abs().mean(),
            )
        expected.append((cutoff, len(train), len(test), *metrics))
    assert {row[3] is None for row in expected} == {True, False}
    assert_rows(baselines.growth_backtest(spark, awkward, cutoffs), expected)


def test_fits_ridge_autoregression_per_customer(spark, awkward):
    expected = []
    for customer, history in table(awkward, "beer_panel").groupby("id_cliente"):
        lags = history[list(MONTHLY_LAGS)].dropna().to_numpy()
        if len(lags) >= 12:
            x, y = lags[:, 1:], lags[:, 0]
            phi = np.linalg.solve(x.T @ x + 0.001 * np.eye(3), x.T @ y)
            expected.append((customer, len(lags), *phi, phi @ lags[-1, :3]))
    assert_rows(baselines.customer_autoregression(spark, awkward), expected)


def test_exponential_smoothing_selects_smallest_optimal_alpha(spark, awkward):
    expected = []
    for customer, history in table(awkward, "dense_panel").groupby("id_cliente"):
        fits = []
        for alpha in np.arange(1, 10) / 10:
            level, sse = history.volumen.iloc[0], 0.0
            for volume in history.volumen.iloc[1:]:
                level, sse = (
                    level + alpha * (volume - level),
                    sse + (volume - level) ** 2,
                )
            fits.append((alpha, sse, 6 * level))
        best = next(
            fit for fit in fits if fit[1] <= min(f[1] for f in fits) * (1 + 1e-9)
        )
        expected.append((customer, int(history.id_periodo.max()), len(history), *best))
    assert_rows(baselines.smoothed_volume_forecast(spark, awkward), expected)


def test_effects_solve_the_full_penalised_regression(spark, awkward):
    sales = table(awkward, "beer_months").query("volumen > 0")
    customers = pd.get_dummies(sales.id_cliente)
    periods = pd.get_dummies(sales.id_periodo)
    x = np.hstack([customers, periods]).astype(float)
    penalty = np.diag([1.0] * customers.shape[1] + [0.0] * periods.shape[1])
    effects = np.linalg.solve(x.T @ x + penalty, x.T @ np.log(sales.volumen))
    ids = [("customer", i) for i in customers] + [("month", i) for i in periods]
    expected = [
        (*key, int(n), np.exp(e)) for key, n, e in zip(ids, x.sum(axis=0), effects)
    ]
    assert_rows(baselines.customer_month_effects(spark, awkward), expected)


def test_clustering_converges_with_low_inertia_and_is_saved(
    spark, larger_sample, tmp_path
):
    customers = baselines.customer_clusters(spark, larger_sample, str(tmp_path))
    rows = customers.toPandas()
    points = np.column_stack([rows.recency, rows.frequency, np.log(rows.volumen)])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(rows.cluster) == set(range(5))
    centroids = np.array([points[rows.cluster == k].mean(axis=0) for k in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == rows.cluster).mean() >= 0.98
    assert (
        distances[np.arange(len(rows)), rows.cluster].sum() <= 0.35 * (points**2).sum()
    )

    saved = Clustering.from_frame(
        spark.read.parquet(current_folder(spark, str(tmp_path)))
    )
    features_df = customers.selectExpr("*", "ln(volumen) AS log_volumen")
    assert features_df.where(saved.nearest() != features_df.cluster).isEmpty()


def test_identical_customers_share_a_cluster_even_if_others_are_empty(spark, tmp_path):
    sales = beer_sales((1, 202403, 2.0), (2, 202403, 2.0), (3, 202403, inf))
    customers = baselines.customer_clusters(
        spark, write_source(tmp_path, venta_historica=sales)
    )
    assert_rows(customers.select("id_cliente", "cluster"), [(1, 0), (2, 0), (3, 1)])


@pytest.mark.parametrize(
    "job",
    [
        baselines.growth_linear_model,
        baselines.customer_month_effects,
        baselines.customer_clusters,
    ],
)
def test_empty_input_produces_no_model(spark, empty, job):
    assert job(spark, empty).isEmpty()
