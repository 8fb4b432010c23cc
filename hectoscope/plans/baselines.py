"""Baseline models of beer volume: linear growth, per-customer forecasts, effects and clusters."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.frames import literal_frame, union_with_label
from hectoscope.functions.numeric import is_finite
from hectoscope.functions.periods import add_months, is_valid_month
from hectoscope.models.clustering import fit_clusters
from hectoscope.models.effects import fit_two_way_effects
from hectoscope.models.evaluation import error_metrics
from hectoscope.models.linear import fit_linear, fit_linear_by, build_coefficient_table
from hectoscope.models.per_series import exponential_smoothing, fit_ridge_by_group
from hectoscope.plans.customers import DEFAULT_YEAR, purchase_behaviour
from hectoscope.plans.features import (
    CUSTOMER_PANEL,
    MONTHLY_LAGS,
    SEMESTER,
    SEMESTER_LAGS,
    TARGET,
    beer_months,
    beer_panel,
    dense_panel,
    target_known_at,
)
from hectoscope.sources.commits import publish
from hectoscope.sources.scratch import materialize
from hectoscope.sources.staging import Source

LINEAR_FEATURES = (*SEMESTER_LAGS, *MONTHLY_LAGS)
BACKTEST_CUTOFFS = (202212, 202306, 202312)
MIN_TRAINING_ROWS = 50


def growth_linear_model(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit and save the linear model of next-semester growth on the semester and monthly lags."""
    model = fit_linear(_read_complete_rows(spark, source), LINEAR_FEATURES, TARGET)
    coefficients = build_coefficient_table(spark, [model] if model else [])
    return publish(coefficients, output, "growth_linear_model")


def growth_backtest(
    spark: SparkSession, source: Source, cutoffs: Sequence[int] = BACKTEST_CUTOFFS
) -> DataFrame:
    """Refit the linear growth model at each cutoff and evaluate it on the following six months.

    Training uses only rows whose target was fully known at the cutoff. All models are fitted in one
    pass and evaluated in another. Error metrics are null for cutoffs with too few training rows.
    """
    rows = materialize(_read_complete_rows(spark, source))
    folds = rows.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
    models = fit_linear_by(
        folds.filter("known_at <= cutoff"), LINEAR_FEATURES, TARGET, "cutoff"
    )

    predicted = F.lit(None).cast("double")
    is_test = F.lit(False)
    for cutoff in cutoffs:
        in_fold = F.col("cutoff") == cutoff
        is_test |= in_fold & F.col("id_periodo").between(
            cutoff + 1, add_months(cutoff, SEMESTER)
        )
        if cutoff in models:
            predicted = F.when(in_fold, models[cutoff].prediction()).otherwise(
                predicted
            )
    test_df = folds.filter(is_test & is_valid_month("id_periodo")).withColumn(
        "predicted", predicted
    )
    metrics = test_df.groupBy("cutoff").agg(*error_metrics(TARGET, "predicted"))

    train_sizes = [
        (cutoff, models[cutoff].n_rows if cutoff in models else 0) for cutoff in cutoffs
    ]
    train_sizes_df = literal_frame(spark, train_sizes, cutoff="int", n_train="bigint")
    report = train_sizes_df.join(metrics, "cutoff", "left")
    return report.selectExpr(
        "cutoff",
        "n_train",
        "coalesce(n_test, 0) AS n_test",
        *(
            f"if(n_train >= {MIN_TRAINING_ROWS}, {x}, null) AS {x}"
            for x in metrics.columns[2:]
        ),
    )


def customer_autoregression(
    spark: SparkSession, source: Source, penalty: float = 0.001, min_rows: int = 12
) -> DataFrame:
    """Fit an AR(3) model to each beer customer's seasonal differences and predict the next one."""
    target, *lags = MONTHLY_LAGS
    latest = [F.max_by(name, "id_periodo").alias(name) for name in MONTHLY_LAGS[:-1]]
    panel = beer_panel(spark, source)
    models = fit_ridge_by_group(
        panel, ["id_cliente"], lags, target, penalty, carry=latest
    )
    forecast = " + ".join(
        f"weights[{i}] * {name}" for i, name in enumerate(MONTHLY_LAGS[:-1])
    )
    return models.filter(F.col("n") >= min_rows).selectExpr(
        "id_cliente",
        "n",
        *(f"weights[{i}] AS phi{i + 1}" for i in range(len(lags))),
        f"{forecast} AS next_value",
    )


def smoothed_volume_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast the next six months of beer volume with exponential smoothing tuned per customer."""
    return exponential_smoothing(
        dense_panel(spark, source), CUSTOMER_PANEL, "volumen"
    ).selectExpr(
        "id_cliente",
        "last_period",
        "n_periods AS n_months",
        "alpha",
        "sse",
        f"{SEMESTER} * level AS forecast_sem",
    )


def customer_month_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose beer volume into multiplicative customer and month effects.

    Monthly volume is modelled as the customer's ``factor`` times the month's. Customer factors
    are shrunk towards 1, which also makes the model identifiable.
    """
    purchases = (
        beer_months(spark, source).filter(is_finite("volumen")).filter("volumen > 0")
    )
    log_volumes = purchases.withColumn("size", F.log("volumen"))
    customers, months = fit_two_way_effects(
        log_volumes, "id_cliente", "id_periodo", "size"
    )
    effects = union_with_label({"customer": customers, "month": months}, "kind")
    return effects.selectExpr("kind", "id", "n", "exp(effect) AS factor")


def customer_clusters(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
    k: int = 5,
) -> DataFrame:
    """Cluster beer customers by recency, frequency and log volume; save centroids and scaling."""
    behaviour = purchase_behaviour(spark, source, year)
    log_volume = F.log(F.least("volumen", F.lit(sys.float_info.max)))
    customers = materialize(behaviour.withColumn("log_volumen", log_volume))
    model = fit_clusters(customers, ["recency", "frequency", "log_volumen"], k)
    publish(model.to_frame(spark), output, "customer_clusters")
    return customers.select(*behaviour.columns, model.nearest().alias("cluster"))


def _read_complete_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Read the panel rows whose target and linear features are all finite."""
    required_cols = [*LINEAR_FEATURES, TARGET]
    rows = beer_panel(spark, source).select(
        "id_periodo", target_known_at(), *required_cols
    )
    return rows.filter(
        " AND ".join(f"abs({name}) < double('inf')" for name in required_cols)
    )
