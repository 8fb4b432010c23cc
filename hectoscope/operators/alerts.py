"""Data quality rules that flag suspicious columns in a profile."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.frames import union_all

MAX_LEVELS = 50
MAX_SHARE = 0.01
MAX_SKEW = 20
MAX_CORRELATION = 0.9

# Rules map an alert name to (condition, reported value) and are grouped by source table.
_COUNT_RULES = {
    "constant": ("nunique = 1", "1"),
    "unique": ("nunique = n_rows AND n_rows > 1", "nunique"),
    "high_cardinality": (f"family = 'text' AND nunique > {MAX_LEVELS}", "nunique"),
    "missing": (f"missing > {MAX_SHARE}D", "missing"),
}
_NUMERIC_RULES = {
    "zeros": (f"zeros > {MAX_SHARE}D", "zeros"),
    "skewed": (f"abs(skew) > {MAX_SKEW} AND NOT isnan(skew)", "skew"),
}
_CORRELATION_RULES = {
    "high_correlation": (f"strongest > {MAX_CORRELATION}D", "strongest")
}
_DATASET_RULES = {"duplicates": ("duplicate_rows > 0", "duplicate_rows")}


def alerts(
    totals_df: DataFrame,
    summary_df: DataFrame,
    correlations_df: DataFrame,
    duplicates_df: DataFrame,
) -> DataFrame:
    """Return one row per dataset, column and triggered ``alert``, with the triggering ``value``.

    The duplicate rows alert applies to the whole dataset, so its ``col`` is null.
    """
    counts_df = totals_df.selectExpr(
        "*", "try_divide(n_rows - non_null, n_rows) AS missing"
    )
    numeric_stats_df = summary_df.selectExpr(
        "*", "try_divide(n_zeros, count + n_missing + n_infinite) AS zeros"
    )
    max_correlation_df = (
        correlations_df.selectExpr(
            "dataset", "pearson", "explode(array(col_a, col_b)) AS col"
        )
        .groupBy("dataset", "col")
        .agg(F.expr("max(abs(nanvl(pearson, null))) AS strongest"))
    )
    return union_all(
        [
            _evaluate_alert_rules(counts_df, _COUNT_RULES),
            _evaluate_alert_rules(numeric_stats_df, _NUMERIC_RULES),
            _evaluate_alert_rules(max_correlation_df, _CORRELATION_RULES),
            _evaluate_alert_rules(
                duplicates_df.selectExpr("*", "string(null) AS col"), _DATASET_RULES
            ),
        ]
    )


def _evaluate_alert_rules(
    metrics_df: DataFrame, rules: Mapping[str, tuple[str, str]]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{alert}', if({condition}, double({value}), null)"
        for alert, (condition, value) in rules.items()
    )
    evaluated_df = metrics_df.selectExpr(
        "dataset", "col", f"stack({len(rules)}, {stack_args}) AS (alert, value)"
    )
    return evaluated_df.filter("value IS NOT NULL")
