"""Random forests with missing value imputation, categorical encoding and feature attribution."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.columns import column, to_ddl, quoted, text_columns
from hectoscope.functions.frames import literal, literal_frame, literal_rows
from hectoscope.functions.numeric import finite
from hectoscope.operators.joins import lookup_join, with_reliable_size_estimate
from hectoscope.session import run_in_parallel
from hectoscope.sources import files
from hectoscope.sources.scratch import materialize

FOREST_SETTINGS = {
    "numTrees": 12,
    "maxDepth": 7,
    "maxBins": 64,
    "minInstancesPerNode": 10,
    "featureSubsetStrategy": "0.5",
    "subsamplingRate": 0.5,
    "seed": 0,
}

# Labels are quantized to a power-of-two step size so that their sums are exact in any order.
LABEL_STEPS = 2**10

# Prior weight, in rows, for target encoding. Shrinks rare categories toward the global mean.
PRIOR_ROWS = 30

# Number of feature permutations sampled for Shapley values. Each is also evaluated in reverse.
EXPLANATION_ORDERS = 3

_INPUT_COLUMNS = {
    "position": "int",
    "name": "string",
    "typical": "double",
    "is_text": "boolean",
    "log_label": "boolean",
}
_LEVEL_COLUMNS = {"level": "string", "mean": "double"}


@dataclass(frozen=True)
class FeatureEncoding:
    """Numeric encoding of one feature column, fitted on the training data.

    For a text column, the ``levels`` table maps each ``level`` to its smoothed ``mean`` label.
    Missing values, infinite values and unseen categories are imputed with ``typical``.
    """

    name: str
    typical: float
    levels: DataFrame | None = None


@dataclass(frozen=True)
class RandomForestModel:
    """A random forest regressor and its feature encodings.

    For a binary label it predicts a probability: each leaf holds the fraction of positives, and
    splitting by variance is equivalent to splitting by Gini impurity. If the training set is empty,
    ``trees`` is ``None`` and the model predicts 0.

    With ``log_label``, the trees are trained on the signed log of the label and predictions are
    transformed back. This keeps outliers from dominating the splits while still allowing large
    predictions.
    """

    inputs: Sequence[FeatureEncoding]
    trees: RandomForestRegressionModel | None
    log_label: bool = False

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        keys: Sequence[str],
        feature_cols: Sequence[str],
        label: str,
        log_label: bool = False,
    ) -> RandomForestModel:
        """Fit the feature encodings and the forest on a materialized DataFrame with finite labels.

        ``keys`` must uniquely identify a row. Tree sampling depends on row position, so the rows
        are partitioned and sorted by key first to make the model reproducible on any cluster.
        """
        y = (
            F.signum(column(label)) * F.log1p(F.abs(column(label)))
            if log_label
            else column(label)
        )
        train_df = train_df.withColumn("_label", F.rint(y * LABEL_STEPS) / LABEL_STEPS)
        n_rows, encodings = _fit_feature_encodings(train_df, feature_cols, "_label")
        if n_rows == 0:
            return cls(encodings, None, log_label)
        # Each task sends fixed-size histograms, so scale both partition count and partition size.
        keys = list(map(quoted, keys))
        n_partitions = 1 + math.isqrt(n_rows) // 48
        encoded_df = (
            _encoded(train_df, encodings)
            .repartition(n_partitions, *keys)
            .sortWithinPartitions(*keys)
            .select(
                array_to_vector("_numbers").alias("_features"),
                F.col("_label").alias("label"),
            )
        )
        # The estimator scans its input three times before it caches a binned copy.
        encoded_df.persist()
        try:
            estimator = RandomForestRegressor(
                featuresCol="_features", **FOREST_SETTINGS
            )
            return cls(encodings, estimator.fit(encoded_df), log_label)
        finally:
            encoded_df.unpersist()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column that is finite for every row."""
        return self._score(_encoded(df, self.inputs), F.col("_numbers")).drop(
            "_numbers"
        )

    def explain(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Estimate Shapley values, returning a ``contribution`` for each row and ``feature``.

        Starting from a baseline of ``typical`` values, features are set to the row's values one at
        a time. A feature's contribution is the resulting change in prediction, averaged over
        several permutations. A row's contributions therefore sum exactly to its prediction minus
        the baseline prediction. ``keys`` must uniquely identify a row.
        """
        n_features = len(self.inputs)
        rng = random.Random(0)
        perms = [
            rng.sample(range(n_features), n_features) for _ in range(EXPLANATION_ORDERS)
        ]
        perms += [perm[::-1] for perm in perms]
        # Each step's prediction is the "after" value for one feature and the "before" for the next.
        steps = [
            (
                [i in perm[:step] for i in range(n_features)],
                [None, *perm][step],
                [*perm, None][step],
            )
            for perm in perms
            for step in range(n_features + 1)
        ]
        keys = list(map(quoted, keys))
        encoded_df = _encoded(df, self.inputs).select(
            *keys, F.col("_numbers").alias("own")
        )
        steps_df = encoded_df.select(
            "*",
            F.inline(
                literal_rows(steps, taken="array<boolean>", ended="int", started="int")
            ),
        )
        masked = (
            f"if(taken[{i}], own[{i}], {enc.typical!r}D)"
            for i, enc in enumerate(self.inputs)
        )
        scored_df = self._score(steps_df, F.expr(f"array({', '.join(masked)})"))
        stack_expr = "stack(2, ended, prediction, started, -prediction) AS (i, x)"
        signed_df = scored_df.selectExpr(*keys, stack_expr)
        totals_df = (
            signed_df.filter("i IS NOT NULL")
            .groupBy(*keys, "i")
            .agg(F.sum("x").alias("x"))
        )
        return totals_df.select(
            *keys,
            literal([enc.name for enc in self.inputs], "array<string>")[
                F.col("i")
            ].alias("feature"),
            (F.col("x") / len(perms)).alias("contribution"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        rows, tables = [], {}
        for position, enc in enumerate(self.inputs):
            rows.append(
                (
                    position,
                    enc.name,
                    enc.typical,
                    enc.levels is not None,
                    self.log_label,
                )
            )
            if enc.levels is not None:
                tables[f"levels_{position}"] = enc.levels
        tables["inputs"] = literal_frame(spark, rows, **_INPUT_COLUMNS)
        writes = [
            partial(df.write.parquet, f"{path}/{name}") for name, df in tables.items()
        ]
        if self.trees is not None:
            writes.append(
                partial(self.trees.write().session(spark).save, f"{path}/trees")
            )
        run_in_parallel(spark, writes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RandomForestModel:
        """Load a model written by :meth:`save`."""
        rows = sorted(
            spark.read.schema(to_ddl(_INPUT_COLUMNS))
            .parquet(f"{path}/inputs")
            .collect()
        )
        trees = None
        if files.exists(spark, f"{path}/trees"):
            trees = (
                RandomForestRegressionModel.read().session(spark).load(f"{path}/trees")
            )
        encodings = []
        reader = spark.read.schema(to_ddl(_LEVEL_COLUMNS))
        for row in rows:
            levels_df = (
                reader.parquet(f"{path}/levels_{row.position}") if row.is_text else None
            )
            encodings.append(FeatureEncoding(row.name, row.typical, levels_df))
        return cls(encodings, trees, rows[0].log_label)

    def _score(self, df: DataFrame, feature_array: Column) -> DataFrame:
        if self.trees is None:
            return df.withColumn("prediction", F.lit(0.0))
        features_df = df.withColumn("_features", array_to_vector(feature_array))
        scored_df = self.trees.transform(features_df).drop("_features")
        if not self.log_label:
            return scored_df
        return scored_df.withColumn(
            "prediction", F.expr("sign(prediction) * expm1(abs(prediction))")
        )


def _encoded(df: DataFrame, encodings: Sequence[FeatureEncoding]) -> DataFrame:
    """Add ``_numbers``, an array with one finite encoded value per feature."""
    joined_df, feature_exprs = df, []
    for position, enc in enumerate(encodings):
        name = enc.name
        if enc.levels is not None:
            name = f"_mean_{position}"
            joined_df = lookup_join(
                joined_df,
                with_reliable_size_estimate(enc.levels).toDF(enc.name, name),
                [enc.name],
            )
        feature_exprs.append(F.coalesce(finite(name), F.lit(enc.typical)))
    return joined_df.select(
        *map(column, df.columns), F.array(*feature_exprs).alias("_numbers")
    )


def _fit_feature_encodings(
    df: DataFrame, feature_cols: Sequence[str], label: str
) -> tuple[int, list[FeatureEncoding]]:
    text_cols = [name for name in feature_cols if name in text_columns(df)]
    numeric_cols = [label, *(name for name in feature_cols if name not in text_cols)]
    n_rows, *means = df.select(
        F.count("*"), *(F.avg(finite(name)) for name in numeric_cols)
    ).first()
    fill_values = {
        name: x if x and math.isfinite(x) else 0.0
        for name, x in zip(numeric_cols, means)
    }

    def fit_target_encoding(name: str) -> DataFrame:
        groups = df.filter(column(name).isNotNull()).groupBy(
            column(name).alias("level")
        )
        mean = (F.sum(label) + PRIOR_ROWS * fill_values[label]) / (
            F.count("*") + PRIOR_ROWS
        )
        return materialize(groups.agg(mean.alias("mean")))

    tables = run_in_parallel(
        df.sparkSession, [partial(fit_target_encoding, name) for name in text_cols]
    )
    levels = dict(zip(text_cols, tables))
    encodings = [
        FeatureEncoding(
            name, fill_values.get(name, fill_values[label]), levels.get(name)
        )
        for name in feature_cols
    ]
    return n_rows, encodings
