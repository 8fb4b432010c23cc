"""Next-semester growth models: regression, classification, ranking and feature attribution.

Customers differ in size by orders of magnitude. Volumes and the target are therefore normalised by
each customer's baseline semester volume, so one random forest can model customers of any size.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hectoscope.functions.frames import union_with_label
from hectoscope.functions.numeric import finite, is_finite
from hectoscope.functions.periods import add_months
from hectoscope.models.evaluation import error_metrics, compute_auc
from hectoscope.models.forest import RandomForestModel
from hectoscope.operators.ranking import running_totals
from hectoscope.plans.enrichment import Dimensions
from hectoscope.plans.features import (
    CUSTOMER_PANEL,
    DEFAULT_AS_OF,
    PANEL_KEY,
    SEMESTER,
    TARGET,
    YEAR,
    beer_panel,
    target_known_at,
)
from hectoscope.sources.commits import new_result
from hectoscope.sources.scratch import cleans_up, materialize, write_parquet
from hectoscope.sources.staging import Source

logger = logging.getLogger(__name__)

DEFAULT_TRAIN_UNTIL = 202312

# Lower bound on the baseline semester volume, in hectolitres, for customers with near-zero sales.
MIN_SCALE = 0.01

# Model inputs per customer-month, as SQL expressions. None of them depends on a future period.
INPUT_FEATURES = {
    "last_month_level": f"{SEMESTER} * volumen / scale",
    "semester_level": "volumen_sem / scale",
    "quarter_vs_semester": f"({SEMESTER} * quarter_mean - volumen_sem) / scale",
    "two_years_vs_semester": f"({SEMESTER} * two_year_mean - volumen_sem) / scale",
    "history_vs_semester": f"({SEMESTER} * history_mean - volumen_sem) / scale",
    "growth_this_semester": "ar0 / scale",
    "growth_a_year_ago": "ar1 / scale",
    "growth_two_years_ago": "ar3 / scale",
    "purchase_frequency": "F_12m",
    "month_of_year": "id_periodo % 100",
    "periods_as_customer": "tenure",
    "customer_size": "ln(scale)",
    "segmento": "segmento",
    "canal": "canal",
    "indice_gse": "indice_gse",
    "densidad_hab": "densidad_hab",
    "imacec": "imacec",
    "tasa_desempleo": "tasa_desempleo",
}


def build_model_dataset(
    spark: SparkSession, source: Source, as_of: int | None = None
) -> DataFrame:
    """Materialize one row per beer customer and period, with :data:`INPUT_FEATURES` and labels."""

    def trailing_mean(value_expr: str, preceding_rows: int | str) -> Column:
        return CUSTOMER_PANEL.over(
            f"avg({value_expr})", f"ROWS {preceding_rows} PRECEDING"
        )

    history = beer_panel(spark, source, as_of).select(
        "*",
        target_known_at(),
        CUSTOMER_PANEL.is_latest().alias("latest"),
        CUSTOMER_PANEL.over("row_number()").alias("tenure"),
        trailing_mean("volumen", 2).alias("quarter_mean"),
        trailing_mean("abs(volumen)", YEAR - 1).alias("year_mean"),
        trailing_mean("volumen", 2 * YEAR - 1).alias("two_year_mean"),
        trailing_mean("volumen", "UNBOUNDED").alias("history_mean"),
    )
    # Dormant customers may reactivate, so floor the baseline at a quarter of the historical mean.
    baseline_volume = SEMESTER * F.greatest(
        finite("year_mean"), F.abs(finite("history_mean")) / 4
    )
    scale = F.greatest(finite("usual"), F.lit(MIN_SCALE))
    scaled = history.withColumn("usual", baseline_volume).withColumn("scale", scale)
    enriched = Dimensions.read(spark, source).deduplicated().attach_to_panel(scaled)
    return materialize(
        enriched.selectExpr(
            *[
                *PANEL_KEY,
                "known_at",
                "latest",
                "volumen_sem",
                "scale",
                f"{TARGET} AS actual",
            ],
            f"{TARGET} / scale AS relative_growth",
            f"int({TARGET} > 0) AS grew",
            *(f"{expression} AS {name}" for name, expression in INPUT_FEATURES.items()),
        )
    )


@cleans_up
def growth_nonlinear_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    train_until: int = DEFAULT_TRAIN_UNTIL,
) -> DataFrame:
    """Train a next-semester growth regressor on data up to ``train_until``; test on later months.

    Saves the ``model``, its test set ``predictions``, and their ``test_error`` alongside that of a
    baseline that always predicts 0. Returns the predictions.
    """
    dataset = build_model_dataset(spark, source)
    with new_result(spark, output, "growth_nonlinear_model") as result_dir:
        model = _train(dataset, "relative_growth", train_until, result_dir)
        predictions = model.predict(_select_test_rows(dataset, train_until))
        predictions = predictions.selectExpr(
            *PANEL_KEY, "actual", "prediction * scale AS predicted"
        )
        predictions = write_parquet(predictions, f"{result_dir}/predictions")
        _write_metrics(
            predictions.select(*error_metrics("actual", "predicted")),
            f"{result_dir}/test_error",
        )
    return predictions


@cleans_up
def growth_classifier(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    train_until: int = DEFAULT_TRAIN_UNTIL,
) -> DataFrame:
    """Train a classifier for the probability of next-semester growth; test on later months.

    Saves the ``model``, its test set ``predictions``, and their ROC AUC as ``test_quality``.
    Returns the predictions.
    """
    dataset = build_model_dataset(spark, source)
    with new_result(spark, output, "growth_classifier") as result_dir:
        model = _train(dataset, "grew", train_until, result_dir)
        predictions = model.predict(_select_test_rows(dataset, train_until))
        predictions = predictions.selectExpr(
            *PANEL_KEY, "grew", "prediction AS probability"
        )
        predictions = write_parquet(predictions, f"{result_dir}/predictions")
        _write_metrics(
            compute_auc(predictions, "grew", "probability"),
            f"{result_dir}/test_quality",
        )
    return predictions


@cleans_up
def growth_potential_ranking(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Rank the active beer customers by predicted growth within their segment.

    Sales after the month ``as_of`` are excluded. Saves the ``model``, then reloads it to compute
    and save the ``ranking``.
    """
    dataset = build_model_dataset(spark, source, as_of)
    with new_result(spark, output, "growth_potential_ranking") as result_dir:
        _train(dataset, "relative_growth", as_of, result_dir)
        scored = RandomForestModel.load(spark, f"{result_dir}/model").predict(
            _get_latest_active_rows(dataset, as_of)
        )
        scored = scored.selectExpr(
            *PANEL_KEY,
            "segmento",
            "volumen_sem",
            "prediction * scale AS predicted_growth",
        )
        ranking_input = materialize(
            scored.selectExpr("*", "0 - predicted_growth AS shortfall", "1L AS n")
        )
        ranked = running_totals(
            ranking_input, ["segmento"], ["shortfall", "id_cliente"]
        )
        ranking = ranked.selectExpr(*scored.columns, "n_before + 1 AS rank")
        return write_parquet(ranking, f"{result_dir}/ranking")


@cleans_up
def growth_drivers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: int = DEFAULT_AS_OF,
    saved_model: str | None = None,
) -> DataFrame:
    """Compute feature contributions to the growth model's predictions, overall and per customer.

    Loads the model from the ``saved_model`` directory if set, otherwise trains it as for ranking.

    For ``scope`` customer, ``contribution`` is the predicted growth, in hectolitres, that a feature
    adds relative to a typical customer-month of the same scale. ``relative_contribution`` is that
    value divided by the customer's baseline semester volume. For ``scope`` overall, both are mean
    absolute values over active customers. ``rank`` 1 is the feature with the largest relative effect.
    """
    dataset = build_model_dataset(spark, source, as_of)
    with new_result(spark, output, "growth_drivers") as result_dir:
        if saved_model:
            model = RandomForestModel.load(spark, saved_model)
        else:
            model = _train(dataset, "relative_growth", as_of, result_dir)
        contributions = model.explain(
            _get_latest_active_rows(dataset, as_of), ["id_cliente", "scale"]
        ).selectExpr(
            "id_cliente",
            "feature",
            "contribution * scale AS contribution",
            "contribution AS relative_contribution",
        )
        by_customer = write_parquet(contributions, f"{result_dir}/contributions")
    overall = by_customer.groupBy("feature").agg(
        F.expr("bigint(null) AS id_cliente"),
        *(
            F.avg(F.abs(name)).alias(name)
            for name in ("contribution", "relative_contribution")
        ),
    )
    rank_window = Window.partitionBy("scope", "id_cliente").orderBy(
        F.abs("relative_contribution").desc(), "feature"
    )
    all_contributions = union_with_label(
        {"customer": by_customer, "overall": overall}, "scope"
    )
    return all_contributions.withColumn("rank", F.row_number().over(rank_window))


def _train(
    dataset: DataFrame, label: str, train_until: int, result_dir: str
) -> RandomForestModel:
    """Fit on the rows whose target was fully observed by ``train_until``, and save the model."""
    train_df = dataset.filter(
        (F.col("known_at") <= train_until) & is_finite("relative_growth")
    )
    model = RandomForestModel.fit(
        train_df, PANEL_KEY, list(INPUT_FEATURES), label, log_label=label != "grew"
    )
    model.save(dataset.sparkSession, f"{result_dir}/model")
    return model


def _select_test_rows(dataset: DataFrame, train_until: int) -> DataFrame:
    return dataset.filter(
        (F.col("id_periodo") > train_until) & F.col("actual").isNotNull()
    )


def _get_latest_active_rows(dataset: DataFrame, as_of: int) -> DataFrame:
    """Return the latest row for each customer active in the semester ending at ``as_of``."""
    return dataset.filter(
        F.col("latest") & (F.col("id_periodo") >= add_months(as_of, 1 - SEMESTER))
    )


def _write_metrics(metrics: DataFrame, path: str) -> None:
    logger.info("%s: %s", path, write_parquet(metrics, path).first().asDict())
