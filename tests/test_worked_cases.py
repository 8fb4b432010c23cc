"""Tests that check jobs against hand-calculated results on small inputs."""

from __future__ import annotations

from math import inf, nan

import pytest

from hectoscope.functions.frames import literal_frame
from hectoscope.jobs import JOBS
from hectoscope.operators.balances import (
    aggregate_balances,
    to_balance_entries,
    balance_total,
)
from tests.support import assert_rows, beer_sales, month_range, write_source


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, sales=(), customers=(), districts=(), **options):
        tables = {"base_clientes": customers, "info_distritos": districts}
        return JOBS[name](
            spark, write_source(tmp_path, venta_historica=sales, **tables), **options
        )

    return run_job


def customer(number, district=None, segment="A", channel="BAR"):
    return number, district, 1, segment, channel, None


def make_district_row(number, population):
    return number, None, population, None, None, None


def test_cohort_retention_is_zero_for_months_without_buyers(run):
    sales = beer_sales(
        (1, 202311, 2.0), (2, 202311, 1.0), (1, 202401, 4.0), (3, 202402, 0.0)
    )
    expected = [(202311, 0, 2, 2, 1.0, 3.0), (202312, 1, 2, 0, 0.0, 0.0)]
    expected += [(202401, 2, 2, 1, 0.5, 4.0), (202402, 3, 2, 0, 0.0, 0.0)]
    assert_rows(run("cohort_retention", sales), [(202311, *row) for row in expected])


def test_spelling_variants_trims_unicode_whitespace_but_keeps_control_characters(run):
    padded, decomposed = "\u3000TEA\u2003", "TE\u0301"
    texts = [
        "TEA",
        "TEA",
        padded,
        "tea",
        "T\x01EA",
        "T EA",
        "TÉ",
        "TÉ",
        decomposed,
        "TE",
    ]
    variants_df = run(
        "spelling_variants", [(i, 3, 1, 1, x, 1, 1.0) for i, x in enumerate(texts)]
    )
    expected = [(padded, 1, "TEA", 2), ("tea", 1, "TEA", 2), (decomposed, 1, "TÉ", 2)]
    assert_rows(variants_df.drop("dataset", "col"), expected)


def test_volume_concentration(run):
    sales = beer_sales(
        (1, 202401, 1.0), (2, 202401, 1.0), (3, 202402, 8.0), (4, 202401, -5.0)
    )
    # Gini: absolute differences over ordered pairs of (1, 1, 8) sum to 28; divide by 2 * 3 * 10.
    assert_rows(
        run("volume_concentration", sales), [(1, 2024, 3, 10.0, 28 / 60, 0.8, 0.8, 0.8)]
    )


def test_profile_alerts(run):
    rows = [(1, 0.0, 5, None, None, None), (2, 1.0, 5, None, None, None)]
    alerts_df = (
        run("profile_alerts", districts=rows)
        .filter("alert != 'missing'")
        .drop("dataset")
    )
    common_alerts = [("unique", 2.0), ("high_correlation", 1.0)]
    expected = [
        (col, *alert) for col in ("id_barrio", "indice_gse") for alert in common_alerts
    ]
    assert_rows(
        alerts_df,
        [*expected, ("indice_gse", "zeros", 0.5), ("n_habitantes", "constant", 1.0)],
    )


def test_join_coverage(run):
    sales = beer_sales(
        (1, 202401, 1.0), (2, 202401, 2.0), (3, 202401, 4.0), (None, None, 8.0)
    )
    customers = [customer(1, 10), customer(2, 11), customer(2, 11)]
    audit_df = run(
        "join_coverage_audit", sales, customers, [make_district_row(10, 5)]
    ).drop("id_categoria")
    coverage = {
        "base_clientes": {
            "single": 1.0,
            "multiple": 2.0,
            "unmatched": 4.0,
            "no_key": 8.0,
        },
        "info_distritos": {"single": 1.0, "unmatched": 2.0, "no_key": 12.0},
        "datos_macro": {"unmatched": 7.0, "no_key": 8.0},
    }
    expected = [
        (table, *row) for table, volumes in coverage.items() for row in volumes.items()
    ]
    assert_rows(audit_df.drop("n_rows"), expected)


def test_segment_subtotals(run):
    sales = beer_sales((1, 202401, 1.0), (1, 202402, 2.0), (2, 202401, 4.0))
    rollup_df = run(
        "segment_volume_rollup", sales, [customer(1), customer(2, segment="B")]
    )
    expected = [
        ("segmento_canal", "A", "BAR", 2, 1, 3.0),
        ("segmento_canal", "B", "BAR", 1, 1, 4.0),
    ]
    expected += [("segmento", "A", None, 2, 1, 3.0), ("segmento", "B", None, 1, 1, 4.0)]
    expected += [("canal", None, "BAR", 3, 2, 7.0), ("total", None, None, 3, 2, 7.0)]
    assert_rows(rollup_df, [(1, 2024, *row) for row in expected])


def test_district_penetration(run):
    sales = beer_sales((1, 202401, 3.0), (3, 202401, 4.0), (3, 202301, 9.0))
    customers = [customer(1, 10), customer(2, 10), customer(3, 11)]
    districts = [
        make_district_row(10, 500),
        make_district_row(11, 2000),
        make_district_row(12, 0),
    ]
    expected = [(10, 500, 2, 1, 3.0, 6.0, 1), (11, 2000, 1, 1, 4.0, 2.0, 2)]
    ranked_df = run("district_penetration", sales, customers, districts)
    assert_rows(ranked_df, [*expected, (12, 0, 0, 0, 0.0, None, None)])


def test_peer_volume_gap_uses_upper_quartile(run):
    sales = beer_sales((1, 202401, 1.0), (2, 202401, 2.0), (3, 202401, 6.0))
    gaps_df = run("peer_volume_gap", sales, list(map(customer, (1, 2, 3))))
    expected = [(1, 4.0, 3.0), (2, 4.0, 2.0), (3, 4.0, 0.0)]
    assert_rows(gaps_df.select("id_cliente", "peer_p75", "gap"), expected)


def test_decomposition_attributes_december_peak_to_seasonality(run):
    sales = beer_sales(
        *((1, m, 13.0 if m % 100 == 12 else 1.0) for m in month_range(202201, 36))
    )
    components_df = run("seasonal_decomposition", sales).filter(
        "id_periodo IN (202311, 202312)"
    )
    assert_rows(
        components_df.select("trend", "seasonal_index"), [(2.0, 0.5), (2.0, 6.5)]
    )


def test_product_family_share_and_growth(run):
    sales = [
        *beer_sales((1, 202301, 2.0), (1, 202401, 3.0)),
        (2, 1, 1, 202401, "ALE", 7, 1.0),
    ]
    shares_df = run("mix_share_growth", sales).select(
        "id_periodo", "tipo_mix", "share", "growth"
    )
    expected = [(202301, "LAGER", 1.0, None), (202401, "LAGER", 0.75, 0.5)]
    assert_rows(shares_df, [*expected, (202401, "ALE", 0.25, None)])


def test_growth_by_segment(run):
    # For volumes 7, 1, 1, ..., next-semester totals are 6 and 6 versus trailing totals of 7 and 8.
    sales = [(1, m, 7.0 if m == 202301 else 1.0) for m in month_range(202301, 8)]
    sales += [(2, m, 3.0) for m in month_range(202301, 7)]
    growth_df = run("growth_by_segment", beer_sales(*sales), [customer(1), customer(2)])
    assert_rows(growth_df, [("A", "BAR", 2, 3, (-1 - 2 + 15) / 3, -1.0, 1 / 3)])


def test_autocorrelation_of_alternating_series_changes_sign_by_lag(run):
    sales = beer_sales(*((1, m, float(m % 2)) for m in month_range(202301, 4)))
    autocorrelation_df = run("volume_autocorrelation", sales, max_lag=2, min_values=4)
    expected = [("volumen", 1, 1, -0.75, -0.75), ("volumen", 2, 1, 0.5, 0.5)]
    assert_rows(autocorrelation_df.filter("n_customers > 0"), expected)


def test_volume_drift(run):
    sales = [(1, 202301, x) for x in (1.0, 2.0, 3.0, 6.0)] + [
        (1, 202401, x) for x in (3.0, 5.0)
    ]
    assert_rows(
        run("volume_drift", beer_sales(*sales)), [(1, "LAGER", 2024, 2, 4, 0.5, 1.0)]
    )


def test_growth_bridge_assigns_one_effect_per_customer_product(run):
    cases = [
        (1, 7, 2.0, 5.0),
        (1, 8, 1.0, None),
        (1, 9, None, nan),
        (1, None, 3.0, 3.0),
    ]
    cases += [
        (2, 7, 4.0, None),
        (3, 7, None, 6.0),
        (3, 8, None, 1.0),
        (None, 7, 2.0, 1.0),
    ]
    sales = [
        (1, customer_id, period, "LAGER", product_id, volume)
        for customer_id, product_id, *volumes in cases
        for period, volume in zip((202312, 202401), volumes)
        if volume is not None
    ]
    expected = [("increase", 1, 1, 2.0, 5.0), ("dropped_product", 1, 1, 1.0, 0.0)]
    expected += [("added_product", 1, 1, 0.0, 0.0), ("unchanged", 1, 1, 3.0, 3.0)]
    expected += [("lost_customer", 1, 1, 4.0, 0.0), ("new_customer", 2, 1, 0.0, 7.0)]
    expected += [("no_customer", 1, 0, 2.0, 1.0)]
    bridge_df = run("growth_bridge", [(i, *sale) for i, sale in enumerate(sales)])
    assert_rows(bridge_df, [(1, 2024, *row) for row in expected])


def test_growth_bridge_ignores_floating_point_error(run):
    cases = [
        ((0.1, 0.2, 0.3), (0.3, 0.2, 0.1)),
        ((0.3,), (0.1, 0.2)),
        ((0.1, 0.2), (0.3, 1e-12)),
    ]
    sales = [
        (customer_id, period, volume)
        for customer_id, yearly_volumes in enumerate(cases)
        for period, volumes in zip((202312, 202401), yearly_volumes)
        for volume in volumes
    ]
    expected = [
        (1, 2024, "unchanged", 2, 2, 0.9, 0.9),
        (1, 2024, "increase", 1, 1, 0.3, 0.3),
    ]
    assert_rows(run("growth_bridge", beer_sales(*sales)), expected)


def test_retracting_values_restores_exact_balance(spark):
    retracted = [0.1, 0.2, 1e-9, -1e17, 1.7e308, 5e-324, inf, -inf, nan, None]
    retained = [
        0.0,
        0.3,
        -255.99999999999997,
        1.7976931348623157e308,
        5e-324,
        inf,
        None,
    ]

    def make_entries(rows, sign):
        return to_balance_entries(
            literal_frame(spark, rows, k="int", x="double"), ["k"], "x", sign
        )

    retracted_rows = [(k, x) for k in range(len(retained) + 1) for x in retracted]
    balances_df = aggregate_balances(
        make_entries([*retracted_rows, *enumerate(retained)], 1), ["k"]
    )
    totals_df = (
        aggregate_balances(
            balances_df.unionByName(make_entries(retracted_rows, -1)), ["k"]
        )
        .groupBy("k")
        .agg(balance_total())
    )
    assert sorted(totals_df.collect()) == list(enumerate(retained))
