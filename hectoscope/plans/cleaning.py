"""Sales history cleaning, with an audit trail of the changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.frames import union_with_label
from hectoscope.functions.numeric import finite, nan_to_null
from hectoscope.operators.frequencies import value_counts
from hectoscope.operators.joins import lookup_join, with_reliable_size_estimate
from hectoscope.operators.text import variant_spellings
from hectoscope.plans.datasets import read_sales
from hectoscope.session import run_in_parallel
from hectoscope.sources.commits import new_result
from hectoscope.sources.scratch import cleans_up, materialize, write_parquet
from hectoscope.sources.staging import SALE_COLUMNS, SALES, Source, table_path

GROUP_KEYS = ("id_categoria", "id_periodo", "tipo_mix")

_COPIES_PER_CHUNK = 100_000
# Allowed difference between two sums of the same volumes, relative to the sum of absolute values.
_RELATIVE_TOLERANCE = 1e-9


@cleans_up
def sales_cleaning_run(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate sales, normalize product family spellings and reconcile against the source.

    Rows are deduplicated on all six business columns, then each family is mapped to its canonical
    spelling. Duplicates created by that mapping are retained. Other jobs can use the output
    directory as a sales source. It also contains the original ``dropped`` and ``respelled`` rows
    and the ``spellings`` mapping, and is published only if its totals match the source.

    Returns kept and dropped row counts and volumes by category, period and normalized family.
    """
    sales = nan_to_null(read_sales(spark, source).select(*SALE_COLUMNS))
    variants = variant_spellings(value_counts({SALES: sales.select("tipo_mix")}))
    deduped = materialize(
        sales.groupBy(*SALE_COLUMNS).agg(F.count("*").alias("copies"))
    )
    with new_result(spark, output, "sales_cleaning_run") as output_dir:
        spellings = write_parquet(
            variants.drop("dataset", "col"), f"{output_dir}/spellings"
        )
        spellings = with_reliable_size_estimate(
            spellings.selectExpr("spelling AS tipo_mix", "usual")
        )

        def normalize_family(df: DataFrame) -> DataFrame:
            mapped = lookup_join(df, spellings, ["tipo_mix"])
            return mapped.withColumn("tipo_mix", F.coalesce("usual", "tipo_mix")).drop(
                "usual"
            )

        outputs = {
            table_path(output_dir, SALES): normalize_family(deduped),
            f"{output_dir}/respelled": lookup_join(
                deduped, spellings, ["tipo_mix"], "inner"
            ),
            f"{output_dir}/dropped": _expand_duplicates(deduped),
        }
        writes = [
            partial(write_parquet, df.select(*SALE_COLUMNS), path)
            for path, df in outputs.items()
        ]
        cleaned, changed, dropped = run_in_parallel(spark, writes)
        reconciliation = _build_reconciliation(
            cleaned, normalize_family(changed), normalize_family(dropped)
        )
        reconciliation = write_parquet(reconciliation, f"{output_dir}/reconciliation")
        _validate_reconciliation(sales, reconciliation)
    return reconciliation


def _expand_duplicates(deduped: DataFrame) -> DataFrame:
    """Expand each row into ``copies - 1`` duplicates, chunking large counts across tasks."""
    chunk_starts = f"explode(sequence(2L, copies, {_COPIES_PER_CHUNK}L)) AS first"
    chunks = (
        deduped.filter("copies > 1")
        .selectExpr("*", chunk_starts)
        .repartition(*SALE_COLUMNS, "first")
    )
    chunk_end = f"least(first + {_COPIES_PER_CHUNK} - 1, copies)"
    return chunks.selectExpr("*", f"explode(sequence(first, {chunk_end}))")


def _build_reconciliation(
    cleaned: DataFrame, changed: DataFrame, dropped: DataFrame
) -> DataFrame:
    parts = {"kept": cleaned, "respelled": changed, "dropped": dropped}
    rows = union_with_label(parts, "part").withColumn(
        "volume", F.zeroifnull(finite("liq_um"))
    )
    return rows.groupBy(*GROUP_KEYS).agg(
        *(F.expr(f"count_if(part = '{part}') AS n_{part}") for part in parts),
        *(
            F.expr(f"sum(if(part = '{x}', volume, 0)) AS volumen_{x}")
            for x in ("kept", "dropped")
        ),
    )


def _validate_reconciliation(sales: DataFrame, reconciliation: DataFrame) -> None:
    volume = F.zeroifnull(finite("liq_um"))
    n_read, read_sum, abs_sum = sales.agg(
        F.count("*"), F.sum(volume), F.sum(F.abs(volume))
    ).first()
    total_exprs = (
        "nvl(sum(n_kept + n_dropped), 0)",
        "sum(volumen_kept + volumen_dropped)",
    )
    n_stored, stored_sum = reconciliation.selectExpr(*total_exprs).first()
    if n_read != n_stored or (
        n_read and abs(read_sum - stored_sum) > _RELATIVE_TOLERANCE * abs_sum
    ):
        raise RuntimeError(
            f"read {n_read} sales of {read_sum} hl, stored {n_stored} of {stored_sum} hl"
        )
