"""Two-way (entity and period) effects for an unbalanced panel, solved exactly in one pass.

Given the period effects, each entity's optimal effect has a closed form. Substituting it leaves a
linear system with one unknown per period. Each task accumulates its entities' contribution with a
matrix product, so the system's size depends on the number of periods, not the number of entities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import quoted
from hectoscope.functions.frames import literal_frame
from hectoscope.sources.scratch import materialize

# Number of calendar months that period codes can represent. At this size the system takes 46 MB.
MAX_PERIODS = 2400


def fit_two_way_effects(
    df: DataFrame,
    entity_col: str,
    period_col: str,
    value_col: str,
    penalty: float = 1.0,
) -> tuple[DataFrame, DataFrame]:
    """Fit effects that minimise ``sum((value - a[entity] - b[period])^2) + penalty * sum(a^2)``.

    ``df`` must have one finite value per entity and integer period. Returns an entity DataFrame
    and a period DataFrame, each with ``id``, the observation count ``n`` and ``effect``.
    """
    spark = df.sparkSession
    observations = materialize(
        df.select(*map(quoted, (entity_col, period_col, value_col))).toDF(
            "id", "period", "y"
        )
    )
    period_counts = dict(
        sorted(observations.groupBy("period").count().take(MAX_PERIODS + 1))
    )
    if len(period_counts) > MAX_PERIODS:
        raise ValueError(
            f"{period_col} has more than {MAX_PERIODS} values, so it is not a calendar"
        )

    effects = (
        _solve_period_effects(observations, np.array(list(period_counts)), penalty)
        if period_counts
        else []
    )
    rows = [
        (period, n, effect)
        for (period, n), effect in zip(period_counts.items(), effects)
    ]
    period_effects = literal_frame(
        spark, rows, id="bigint", n="bigint", effect="double"
    )
    joined = observations.join(
        F.broadcast(period_effects.selectExpr("id AS period", "effect")), "period"
    )
    entity_effects = joined.groupBy("id").agg(
        F.count("*").alias("n"),
        F.expr(f"sum(y - effect) / (count(*) + {penalty}D) AS effect"),
    )
    return entity_effects, period_effects


def _solve_period_effects(
    observations: DataFrame, periods: np.ndarray, penalty: float
) -> list[float]:
    n_periods = len(periods)

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        system = np.zeros((n_periods, n_periods + 1))
        for batch in batches:
            points = batch["series"].flatten()
            indices = (
                batch["series"].value_parent_indices().to_numpy(),
                np.searchsorted(periods, points.field("period").to_numpy()),
            )
            observed, y = np.zeros((2, batch.num_rows, n_periods))
            observed[indices], y[indices] = 1.0, points.field("y").to_numpy()
            weights = observed.T / (observed.sum(axis=1) + penalty)
            system[:, :n_periods] += np.diag(observed.sum(axis=0)) - weights @ observed
            system[:, n_periods] += y.sum(axis=0) - weights @ y.sum(axis=1)
        nonzero_idx = np.flatnonzero(system)
        yield pa.record_batch(
            {"cell": nonzero_idx, "value": system.ravel()[nonzero_idx]}
        )

    series = (
        observations.repartition("id")
        .groupBy("id")
        .agg(F.collect_list(F.struct("period", "y")).alias("series"))
    )
    partial_sums = series.select("series").mapInArrow(
        accumulate_normal_equations, "cell bigint, value double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    system = np.zeros((n_periods, n_periods + 1))
    system.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return np.linalg.solve(system[:, :n_periods], system[:, n_periods]).tolist()
