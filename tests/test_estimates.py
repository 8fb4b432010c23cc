"""Test that approximate results stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from hectoscope.operators.sketches import approx_distinct_counts, approx_heavy_hitters
from hectoscope.plans import families, profiles, trends
from tests.support import run_sql

PURCHASES_SQL = """
    SELECT *, id_periodo // 100 * 12 + id_periodo % 100 AS month FROM venta_historica
    WHERE id_cliente IS NOT NULL AND tipo_mix IS NOT NULL AND liq_um > 0 AND isfinite(liq_um)
      AND id_periodo BETWEEN 190001 AND 209912 AND id_periodo % 100 BETWEEN 1 AND 12
"""


@pytest.fixture(params=["awkward", "larger_sample", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    columns = ["id", "string(id % 50000) AS t", "'' AS e"]
    df = spark.range(400_000, numPartitions=5).selectExpr(*columns)
    actual = {
        row.col: row.approx_nunique
        for row in approx_distinct_counts({"d": df}).collect()
    }
    assert (
        is_within_tolerance(actual["id"], 400_000)
        and is_within_tolerance(actual["t"], 50_000)
        and actual["e"] == 1
    )


def test_approx_active_customers_are_within_tolerance(spark, source):
    exact_rows = run_sql(
        source,
        f"""WITH purchases AS ({PURCHASES_SQL})
            SELECT tipo_mix, m.id_periodo, count(*) FILTER (p.month = m.month) AS n,
                   count(DISTINCT id_cliente) FILTER (p.month = m.month) AS in_month,
                   count(DISTINCT id_cliente) AS in_year
            FROM (SELECT DISTINCT tipo_mix, id_periodo, month FROM purchases) m
            JOIN purchases p USING (tipo_mix)
            WHERE m.month - p.month BETWEEN 0 AND 11 GROUP BY ALL""",
    ).to_pylist()
    actual = {
        row[:2]: row for row in trends.approx_active_customers(spark, source).collect()
    }
    assert len(actual) == len(exact_rows)
    for expected in exact_rows:
        row = actual[expected["tipo_mix"], expected["id_periodo"]]
        assert row.n_purchases == expected["n"]
        assert is_within_tolerance(row.customers_month, expected["in_month"])
        assert is_within_tolerance(row.customers_12m, expected["in_year"])


def test_approx_frequent_values_are_within_tolerance(spark, source):
    actual = profiles.approx_frequent_values(spark, source).toPandas()
    for name in ("id_cliente", "id_sku_venta", "tipo_mix"):
        values = (
            run_sql(source, f"SELECT {name}::TEXT AS v FROM venta_historica")
            .to_pandas()
            .v
        )
        approx_counts = actual[actual.col == name].set_index("value").approx_rows
        check_heavy_hitters(approx_counts, values.value_counts(), len(values))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 1000 BETWEEN 1 AND 7 THEN -2 ELSE id END AS v"
    df = spark.range(300_000, numPartitions=6).selectExpr(value_expr)
    actual = approx_heavy_hitters(df, ["v"], 0.01, 0.002).toPandas().set_index("value")
    check_heavy_hitters(
        actual.approx_rows, pd.Series({"-1": 3000, "-2": 2100}), 300_000
    )


def check_heavy_hitters(approx_counts, exact_counts, n_rows):
    assert set(exact_counts[exact_counts >= 0.01 * n_rows].index) <= set(
        approx_counts.index
    )
    assert (exact_counts[approx_counts.index] >= 0.008 * n_rows).all()
    assert (
        abs(exact_counts[approx_counts.index] - approx_counts) <= 0.002 * n_rows
    ).all()


def test_approx_quartiles_and_outlier_counts(spark, source):
    sales = run_sql(source, "FROM venta_historica WHERE isfinite(liq_um)").to_pandas()
    groups = sales.groupby(["tipo_mix", "id_periodo"]).liq_um
    actual = families.approx_iqr_outliers(spark, source).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        xs = groups.get_group(row[:2]).to_numpy()
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert q in xs
            assert (xs < q).sum() <= (p + 0.005) * len(xs) + 1
            assert (xs <= q).sum() >= (p - 0.005) * len(xs) - 1
        assert (row.n, row.outliers) == (
            len(xs),
            ((xs < row.lower) | (xs > row.upper)).sum(),
        )


def test_approx_yearly_kde_is_within_tolerance(spark, awkward):
    query = PURCHASES_SQL.replace("id_cliente IS NOT NULL", "liq_um < 10")
    sales = run_sql(awkward, query).to_pandas()
    groups = sales.groupby(["tipo_mix", sales.id_periodo // 100]).liq_um
    curves = (
        families.approx_kde(spark, awkward)
        .toPandas()
        .groupby(["tipo_mix", "sale_year"])
    )
    assert curves.ngroups == (groups.nunique() > 1).sum()
    for key, curve in curves:
        xs = groups.get_group(key).to_numpy()
        curve = curve.sort_values("i")
        bandwidth = xs.std(ddof=1) * len(xs) ** -0.2
        grid = np.linspace(xs.min() - 3 * bandwidth, xs.max() + 3 * bandwidth, 200)
        exact = (
            np.exp(-0.5 * ((grid[:, None] - xs) / bandwidth) ** 2).mean(axis=1)
            / bandwidth
            / np.sqrt(2 * np.pi)
        )
        np.testing.assert_allclose(curve.x, grid, atol=1e-9)
        assert abs(curve.density - exact).max() <= 0.01 * exact.max()
