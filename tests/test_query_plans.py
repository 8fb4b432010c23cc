"""Test the physical plan properties that determine job scalability."""

from __future__ import annotations

import re

import pytest

from hectoscope.jobs import JOBS
from hectoscope.operators.frequencies import value_counts
from hectoscope.plans.datasets import read_sales
from hectoscope.plans.features import build_feature_table
from tests.support import get_physical_plan, settings, write_source


def sales_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "venta_historica" in line
    ]


def test_feature_table_prunes_columns_and_sorts_once(spark, sample):
    plan = get_physical_plan(build_feature_table(spark, sample))
    (scan,) = sales_scans(plan)
    assert "EqualTo(id_categoria,1)" in scan
    assert (
        "struct<id_categoria:int,id_cliente:bigint,id_periodo:int,liq_um:double>"
        in scan
    )
    assert "partial_sum" in plan
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (2, 1)


def test_large_customer_table_join_does_not_reshuffle_panel(spark, tmp_path):
    customers = [(i, 1, 1, "ALTO", "BAR", None) for i in range(20_000)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        plan = get_physical_plan(
            build_feature_table(spark, write_source(tmp_path, base_clientes=customers))
        )
    assert "SortMergeJoin [id_cliente" in plan
    assert plan.count("Exchange hashpartitioning") == 3


def test_customer_table_is_not_broadcast_when_uncompressed_size_exceeds_threshold(
    spark, tmp_path
):
    customers = [(i, 1, 1, "ALTO", "BAR", "a long remark " * 300) for i in range(3000)]
    source = write_source(tmp_path, base_clientes=customers)
    assert (tmp_path / "base_clientes.parquet").stat().st_size < 50_000
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"}):
        for df in (
            build_feature_table(spark, source),
            JOBS["enrich_sales"](spark, source),
        ):
            assert re.search(
                r"SortMergeJoin \[(coalesce\()?id_cliente", get_physical_plan(df)
            )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("negative_rows", "LessThan(liq_um,0.0)"),
        ("sql_query", "EqualTo(tipo_mix,GASEOSAS)"),
        ("scoring_snapshot", "LessThanOrEqual(id_periodo,202406)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample, name, pushed):
    (scan,) = sales_scans(get_physical_plan(JOBS[name](spark, sample)))
    assert pushed in scan


def test_value_counts_use_one_scan_and_one_shuffle(spark, sample):
    plan = get_physical_plan(value_counts({"sales": read_sales(spark, sample)}))
    assert (len(sales_scans(plan)), plan.count("Exchange")) == (1, 1)


def test_top_k_limit_is_applied_before_shuffle(spark, sample):
    plan = get_physical_plan(JOBS["profile_text_tokens"](spark, sample))
    assert re.search("WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("name", ["skew_kurtosis", "profile_overview"])
def test_simple_aggregation_jobs_skip_value_counts(spark, sample, monkeypatch, name):
    monkeypatch.delattr("hectoscope.operators.profiler.value_counts")
    assert "value_double" not in get_physical_plan(JOBS[name](spark, sample))


def test_associations_compute_value_counts_only_for_string_columns(
    spark, sample, monkeypatch
):
    def checked_value_counts(datasets):
        assert {dtype for df in datasets.values() for _, dtype in df.dtypes} == {
            "string"
        }
        return value_counts(datasets)

    monkeypatch.setattr("hectoscope.plans.profiles.value_counts", checked_value_counts)
    monkeypatch.delattr("hectoscope.operators.profiler.value_counts")
    assert not JOBS["profile_associations"](spark, sample).isEmpty()
