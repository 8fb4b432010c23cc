"""Model evaluation metrics, each aggregated to a single row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import column, quoted
from hectoscope.operators.ranking import running_totals
from hectoscope.sources.scratch import materialize


def error_metrics(label_col: str, prediction_col: str) -> list[Column]:
    """Return the aggregates ``n_test``, ``mae``, ``rmse`` and ``mae_zero`` (all-zero baseline)."""
    error_sql = f"({quoted(label_col)} - {quoted(prediction_col)})"
    return [
        F.expr(f"count({quoted(label_col)}) AS n_test"),
        F.expr(f"avg(abs({error_sql})) AS mae"),
        F.expr(f"sqrt(avg({error_sql} * {error_sql})) AS rmse"),
        F.expr(f"avg(abs({quoted(label_col)})) AS mae_zero"),
    ]


def compute_auc(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return ``n_test`` and the exact ROC ``auc`` for 0/1 labels, counting tied scores as half."""
    counts_by_score = df.groupBy(column(score_col).alias("score")).agg(
        F.expr(f"count_if({quoted(label_col)} = 1) AS ones"),
        F.expr(f"count_if({quoted(label_col)} = 0) AS zeros"),
        F.lit("all").alias("rows"),
    )
    cumulative_counts = running_totals(
        materialize(counts_by_score), ["rows"], ["score"], ["zeros"]
    )
    return cumulative_counts.selectExpr(
        "coalesce(sum(ones + zeros), 0) AS n_test",
        "try_divide(sum(ones * (zeros_before + zeros / 2)), double(sum(ones)) * sum(zeros)) AS auc",
    )
