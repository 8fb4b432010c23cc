"""Test the growth models for holdout accuracy, data leakage and save/load consistency."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from hectoscope.definitions import sql_definition
from hectoscope.functions.frames import literal_frame
from hectoscope.models import recommender
from hectoscope.models.evaluation import compute_auc
from hectoscope.models.forest import RandomForestModel
from hectoscope.plans import growth, potential
from hectoscope.plans.features import PANEL_KEY, TARGET
from hectoscope.sources.commits import current_folder
from tests.awkward import build_edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    assert_same_table,
    beer_sales,
    month_range,
    run_sql,
    settings,
    write_source,
)


@pytest.fixture(scope="module")
def panel(larger_sample):
    return run_sql(larger_sample, sql_definition("beer_panel")).to_pandas()


def test_random_forest_beats_zero_growth_baseline(
    spark, larger_sample, panel, tmp_path
):
    predictions = growth.growth_nonlinear_model(spark, larger_sample, str(tmp_path))
    holdout = panel[panel.id_periodo > 202312].dropna(subset=TARGET)
    assert_rows(
        predictions.drop("predicted"),
        holdout[[*PANEL_KEY, TARGET]].itertuples(index=False),
    )
    pdf = predictions.toPandas()
    mae = (pdf.actual - pdf.predicted).abs().mean()
    baseline_mae = pdf.actual.abs().mean()
    assert mae <= 0.9 * baseline_mae

    folder = current_folder(spark, str(tmp_path))
    saved_metrics = spark.read.parquet(f"{folder}/test_error").select("mae", "mae_zero")
    assert_rows(saved_metrics, [(mae, baseline_mae)])
    test_df = growth.build_model_dataset(spark, larger_sample).join(
        predictions, list(PANEL_KEY), "left_semi"
    )
    rescored = RandomForestModel.load(spark, f"{folder}/model").predict(test_df)
    rescored = rescored.selectExpr(
        *PANEL_KEY, "actual", "prediction * scale AS predicted"
    )
    assert_same_table(rescored, predictions)


def test_classifier_ranks_growing_customers_higher(spark, larger_sample, tmp_path):
    pdf = growth.growth_classifier(spark, larger_sample, str(tmp_path)).toPandas()
    assert pdf.probability.between(0, 1).all()
    pos_scores, neg_scores = (
        pdf.probability[pdf.grew == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc >= 0.68
    saved_metrics = spark.read.parquet(
        f"{current_folder(spark, str(tmp_path))}/test_quality"
    )
    assert_rows(saved_metrics, [(len(pdf), auc)])


def test_ranking_correlates_with_future_growth(spark, larger_sample, panel):
    ranking = growth.growth_potential_ranking(spark, larger_sample).toPandas()
    latest_periods = (
        panel[panel.id_periodo.between(202401, 202406)]
        .groupby("id_cliente")
        .id_periodo.max()
    )
    assert dict(zip(ranking.id_cliente, ranking.id_periodo)) == latest_periods.to_dict()
    for _, segment in ranking.groupby("segmento", dropna=False):
        ordered = segment.sort_values(
            ["predicted_growth", "id_cliente"], ascending=[False, True]
        )
        assert list(ordered["rank"]) == list(range(1, len(segment) + 1))
    labeled = ranking.merge(panel, on=list(PANEL_KEY)).dropna(subset=TARGET)
    assert len(labeled) >= 100
    assert labeled.predicted_growth.rank().corr(labeled[TARGET].rank()) >= 0.25


@pytest.fixture
def until_june_2023(tmp_path):
    tables = build_edge_case_tables()
    history = tables["venta_historica"]
    tables["venta_historica"] = [
        row for row in history[::-1] if (row[3] or 0) <= 202306
    ]
    tables["datos_macro"] = [
        row for row in tables["datos_macro"] if (row[0] or 0) <= 202306
    ]
    return write_source(tmp_path, **tables)


def test_features_do_not_leak_future_data(spark, awkward, until_june_2023):
    columns = [*PANEL_KEY, "scale", *growth.INPUT_FEATURES]
    as_of_df = growth.build_model_dataset(spark, until_june_2023).select(*columns)
    full_history_df = (
        growth.build_model_dataset(spark, awkward)
        .where("id_periodo <= 202306")
        .select(*columns)
    )
    assert_same_table(as_of_df, full_history_df)


def test_point_in_time_ranking_is_reproducible(spark, awkward, until_june_2023):
    original = growth.growth_potential_ranking(spark, until_june_2023, as_of=202306)
    with settings(spark, LARGE_DATA_CONF):
        recomputed = growth.growth_potential_ranking(spark, awkward, as_of=202306)
    assert_same_table(original, recomputed)


def test_computes_per_customer_and_overall_contributions_on_dirty_data(
    spark, awkward, tmp_path
):
    original = growth.growth_drivers(spark, awkward, str(tmp_path))
    model_path = f"{current_folder(spark, str(tmp_path))}/model"
    recomputed = growth.growth_drivers(spark, awkward, saved_model=model_path)
    assert_same_table(recomputed.drop("rank"), original.drop("rank"))

    contributions = original.toPandas()
    assert np.isfinite(contributions.contribution).all()
    for _, group in contributions.groupby(["scope", "id_cliente"], dropna=False):
        assert set(group.feature) == set(growth.INPUT_FEATURES)
    overall = contributions[contributions.scope == "overall"].sort_values("rank")
    assert overall.relative_contribution.is_monotonic_decreasing
    assert overall.relative_contribution.iloc[0] > 0


@pytest.mark.parametrize(
    "first_month", [202306, 202401], ids=["one training row", "none"]
)
def test_predictions_are_finite_with_little_or_no_training_data(
    spark, tmp_path, first_month
):
    sales = [(1, period, 2.0) for period in month_range(first_month, 16)]
    sales += [
        (2, period, inf if period == 202402 else 0.0)
        for period in month_range(202401, 12)
    ]
    source = write_source(tmp_path, venta_historica=beer_sales(*sales))
    predictions = growth.growth_nonlinear_model(spark, source).toPandas()
    assert (
        set(predictions.id_cliente) == {1, 2}
        and np.isfinite(predictions.predicted).all()
    )


def test_contributions_are_additive_and_identify_informative_features(spark):
    rng = np.random.default_rng(5)
    rows = [
        (i, x, rng.normal(), kind, 3 * (x > 0) + 2.0 * (kind == "b"))
        for i, (x, kind) in enumerate(zip(rng.normal(size=800), "ab" * 400))
    ]
    schema = {
        "id": "int",
        "signal": "double",
        "noise": "double",
        "kind": "string",
        "y": "double",
    }
    train_df = literal_frame(spark, rows, **schema)
    model = RandomForestModel.fit(train_df, ["id"], ["signal", "noise", "kind"], "y")
    test_df = literal_frame(
        spark, [*rows[:40], (-1, nan, None, "unseen", 0.0)], **schema
    )
    predictions = (
        model.predict(test_df).toPandas().set_index("id").prediction.sort_index()
    )
    contributions = model.explain(test_df, ["id"]).toPandas()
    totals = contributions.groupby("id").contribution.sum()
    np.testing.assert_allclose(totals, predictions - predictions[-1], atol=1e-12)
    importance = contributions.contribution.abs().groupby(contributions.feature).mean()
    assert min(importance["signal"], importance["kind"]) > 5 * importance["noise"]


def test_auc_gives_half_credit_to_tied_scores(spark, any_size):
    rows = [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)]
    metrics = compute_auc(literal_frame(spark, rows, y="int", p="double"), "y", "p")
    assert_rows(metrics, [(4, 0.875)])


def test_random_forest_distinguishes_all_categorical_levels(spark, any_size):
    columns = "id", "'channel ' || id % 40 AS canal", "double(id % 40 * 7 % 40) AS y"
    train_df = spark.range(4000).selectExpr(*columns)
    predictions = (
        RandomForestModel.fit(train_df, ["id"], ["canal"], "y")
        .predict(train_df.where("id < 40"))
        .toPandas()
    )
    assert np.diff(predictions.sort_values("y").prediction).min() > 0


def test_extreme_growth_is_not_clipped(spark, tmp_path):
    history = [
        (1, month, 1.0 if month < 202307 else 51.0) for month in month_range(202301, 12)
    ]
    df = growth.build_model_dataset(
        spark, write_source(tmp_path, venta_historica=beer_sales(*history))
    )
    assert df.where("id_periodo = 202306").first().relative_growth == 50
    train_df = spark.range(400).selectExpr(
        "id", "id % 2 AS x", "if(x = 1, 50D, -20D) AS y"
    )
    model = RandomForestModel.fit(train_df, ["id"], ["x"], "y", log_label=True)
    predictions = sorted(
        row.prediction for row in model.predict(train_df.where("id < 2")).collect()
    )
    assert predictions == pytest.approx([-20, 50], rel=1e-3)


def test_recommendations_match_saved_model_top_k_and_beat_popularity_baseline(
    spark, larger_sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(recommender, "TILE_CUSTOMERS", 150)
    monkeypatch.setattr(recommender, "TILE_PRODUCTS", 200)
    recommendations = potential.product_recommendations(
        spark, larger_sample, str(tmp_path)
    )
    folder = current_folder(spark, str(tmp_path))
    user_factors, item_factors = (
        dict(spark.read.parquet(f"{folder}/model/{entity}").collect())
        for entity in ("customers", "products")
    )
    query = f"""SELECT id_cliente, id_sku_venta, id_periodo FROM ({sql_definition("sales")})
                    WHERE id_categoria IN (1, 3) AND is_month AND liq_um > 0 AND isfinite(liq_um)"""
    purchases = run_sql(larger_sample, query).drop_null().to_pandas()
    expected, n_hits = [], 0
    for customer, history in purchases.groupby("id_cliente"):
        if history.id_periodo.between(202401, 202406).any():
            candidates = set(item_factors) - set(
                history.id_sku_venta[history.id_periodo <= 202406]
            )
            top_k = sorted(
                (-np.dot(user_factors[customer], item_factors[sku]), sku)
                for sku in candidates
            )[:5]
            expected += [
                (customer, rank, sku, -float(neg_score))
                for rank, (neg_score, sku) in enumerate(top_k, start=1)
            ]
            n_hits += len(
                {sku for _, sku in top_k}
                & set(history.id_sku_venta[history.id_periodo < 202501])
            )
    assert_rows(recommendations, expected)
    hits = {
        row.method: row.n_hits for row in spark.read.parquet(f"{folder}/hits").collect()
    }
    assert hits["model"] == n_hits >= 1.5 * hits["most_bought"] > 0


def test_recommendations_are_empty_without_purchases(spark, empty):
    assert potential.product_recommendations(spark, empty).isEmpty()
