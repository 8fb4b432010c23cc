"""Tests for jobs that write multiple tables, and for the CLI."""

from __future__ import annotations
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from hectoscope import cli
from hectoscope.definitions import sql_definition
from hectoscope.plans import cleaning, enrichment, trends, univariate
from hectoscope.sources.commits import current_folder
from tests.support import assert_rows, beer_sales, run_sql, write_source

PROFILE_SECTIONS = {
    "overview",
    "numeric",
    "frequencies",
    "text_lengths",
    "text_tokens",
    "correlations",
    "associations",
    "interactions",
    "missing_patterns",
    "missing_correlations",
    "rows",
    "alerts",
}


def run_reference_sql(source, name):
    return run_sql(source, sql_definition(name))


def list_sections(folder):
    return {path.name for path in Path(folder).iterdir()}


def test_univariate_report_supports_arbitrary_tables(spark, tmp_path):
    prices = pa.table({"shop": list("abcdef"), "price": [1, 2, 3, 4, 5, 100]})
    pq.write_table(prices, tmp_path / "prices.parquet")
    output = str(tmp_path / "out")
    stats_df = univariate.univariate_report(
        spark, str(tmp_path), output, tables=["prices"]
    )
    assert_rows(stats_df.select("dataset", "col", "median"), [("prices", "price", 3.5)])
    outliers = pq.read_table(f"{current_folder(spark, output)}/prices/out_rows")
    assert_rows(outliers, [("prices", "price", 1, "f", 100.0)])


def test_cli_passes_parameters_and_writes_output(spark, awkward, tmp_path, capsys):
    parameters = ["--set", "family=ONLY ONE", "--set", "high=2"]
    cli.main(
        [
            "filter_mix_range",
            "--source",
            awkward,
            "--output",
            str(tmp_path),
            *parameters,
        ]
    )
    output_df = spark.read.parquet(current_folder(spark, str(tmp_path)))
    assert_rows(output_df.select("id_cliente", "liq_um"), [(201, 1.5)])
    assert "ONLY ONE" in capsys.readouterr().out


def test_cli_reports_unknown_parameter(awkward, capsys):
    with pytest.raises(SystemExit):
        cli.main(["mix_stats", "--source", awkward, "--set", "colour=red"])
    assert "no parameter colour" in capsys.readouterr().err


def test_trend_series_reports_all_invalid_periods(spark, tmp_path):
    sales = beer_sales(*((1, period, 1.0) for period in [*range(70), 0, 202401, None]))
    source = write_source(tmp_path, venta_historica=sales)
    report_path = str(tmp_path / "report")
    assert trends.trend_series(spark, source, report_path).count() == 1
    invalid_periods = pq.read_table(current_folder(spark, report_path))
    assert_rows(invalid_periods, [(period, 1 if period else 2) for period in range(70)])


def test_cleaning_deduplicates_before_normalizing_spellings(spark, tmp_path):
    families = ["TEA", "TEA", "TEA", " tea", " tea", "Tea", None]
    sales = [(i, 3, 7, 202401, family, 1, 2.0) for i, family in enumerate(families)]
    source = write_source(tmp_path, venta_historica=sales)
    output = str(tmp_path / "out")
    summary_df = cleaning.sales_cleaning_run(spark, source, output)
    expected = [("TEA", 3, 2, 3, 6.0, 6.0), (None, 1, 0, 0, 2.0, 0.0)]
    assert_rows(summary_df, [(3, 202401, *row) for row in expected])
    cleaned_path = current_folder(spark, output)
    assert_rows(enrichment.monthly_volume(spark, cleaned_path), [(3, 7, 202401, 8.0)])
    duplicates = pq.read_table(f"{cleaned_path}/dropped", columns=["tipo_mix"])
    assert_rows(duplicates, [("TEA",), ("TEA",), (" tea",)])
    spellings = pq.read_table(f"{cleaned_path}/spellings")
    assert_rows(spellings, [(" tea", 2, "TEA", 3), ("Tea", 1, "TEA", 3)])
