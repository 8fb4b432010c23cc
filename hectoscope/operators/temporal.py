"""Summary statistics for date and timestamp columns, computed from their value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.operators.frequencies import COLUMN_KEY
from hectoscope.operators.ranking import running_totals
from hectoscope.operators.summary import QUARTILES, quantile
from hectoscope.sources.scratch import materialize

_MICROS_PER_SECOND = 1_000_000


def describe_times(counts: DataFrame) -> DataFrame:
    """Compute ``n``, ``n_missing``, ``nunique``, min, max, quartiles and mean per temporal column.

    Dates are treated as midnight, and time zone-aware timestamps are taken in UTC. The resulting
    timestamps are computed exactly, floored to seconds and returned as strings.
    """
    times = counts.filter("family = 'temporal'").selectExpr(
        *COLUMN_KEY, "value_integer AS micros", "n", "if(micros IS NULL, 0, n) AS w"
    )
    ranked = running_totals(materialize(times), COLUMN_KEY, ["micros"], ["w"])
    decimal_micros = "CAST(micros AS DECIMAL(19))"
    quantile_exprs = (
        quantile(
            f"CAST({p} * (w_total - 1) AS DECIMAL(16, 2))",
            decimal_micros,
            "w_before",
            "w",
        ).alias(name)
        for name, p in QUARTILES.items()
    )
    stats = ranked.groupBy(*COLUMN_KEY).agg(
        F.sum("w").alias("n"),
        F.expr("sum(n - w) AS n_missing"),
        F.count("micros").alias("nunique"),
        F.min("micros").alias("min"),
        *quantile_exprs,
        F.max("micros").alias("max"),
        F.expr(f"sum({decimal_micros} * w) AS mean"),
    )

    def format_timestamp(name: str, divisor: str = str(_MICROS_PER_SECOND)) -> str:
        seconds = f"({name} - pmod({name}, {divisor})) DIV ({divisor})"
        timestamp = f"timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ '1970-01-01')"
        return f"string({timestamp}) AS {name}"

    return stats.selectExpr(
        *stats.columns[:5],
        *map(format_timestamp, ["min", *QUARTILES, "max"]),
        format_timestamp(
            "mean", f"CAST(greatest(n, 1) AS DECIMAL(19)) * {_MICROS_PER_SECOND}"
        ),
    )
