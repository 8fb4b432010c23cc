"""Test ranks, moments, quantiles, outliers and densities against hand-computed values and NumPy."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hectoscope.functions.frames import literal_frame
from hectoscope.operators.density import (
    APPROXIMATE,
    histogram,
    kernel_density,
    kernel_density_from_rows,
)
from hectoscope.operators.outliers import (
    box_plot_stats,
    first_outliers,
    outlier_summary,
)
from hectoscope.operators.ranking import count_below, running_totals
from hectoscope.operators.summary import (
    frequency_table,
    median_absolute_deviations,
    modes,
    summarize,
)
from hectoscope.operators.trimming import trim_outliers
from tests.support import LARGE_DATA_CONF, assert_rows, settings

GROUP_KEYS = ["g"]
ONE_OUTLIER = {"a": [1, 2, 3, 4, 5, 100]}


def make_df(spark, groups):
    rows = [
        (g, None if x is None else float(x)) for g, xs in groups.items() for x in xs
    ]
    return literal_frame(spark, rows, g="string", x="double")


def make_frequency_table(spark, groups):
    return frequency_table(make_df(spark, groups), GROUP_KEYS, "x")


def long_tailed_samples():
    rng = np.random.default_rng(1)
    return {
        "continuous": rng.lognormal(0, 1.2, 1500),
        "tied": rng.geometric(0.3, 700).astype(float),
        "ids": 5e9 + rng.integers(0, 1000, 200),
        "mostly constant": np.array([2.0] * 20 + [3.0, 50.0]),
        None: np.array([1.0, 2.0, 4.0, 9.0]),
    }


def exact_kde(values, grid):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-0.5 * ((np.asarray(grid)[:, None] - values) / bandwidth) ** 2)
    return kernels.sum(axis=1) / (len(values) * bandwidth * np.sqrt(2 * np.pi))


def test_summary_statistics_match_known_values(spark):
    row = summarize(make_frequency_table(spark, ONE_OUTLIER), GROUP_KEYS).first()
    assert (row.q1, row.median, row.q3) == (2.25, 3.5, 4.75)
    moments = (row.mean, row.std, row.skew, row.kurtosis)
    assert moments == pytest.approx(
        (19.166667, 39.625329, 2.442473, 5.973275), abs=1e-6
    )


def test_higher_moments_are_null_for_small_samples_and_zero_for_constants(spark):
    groups = {str(n): [0.1] * n + [None, nan, inf] for n in range(1, 5)}
    summary = summarize(make_frequency_table(spark, groups), GROUP_KEYS)
    summary = summary.select("count", "mean", "std", "skew", "kurtosis")
    assert sorted(map(tuple, summary.collect())) == [
        (1, 0.1, None, None, None),
        (2, 0.1, 0.0, None, None),
        (3, 0.1, 0.0, 0.0, None),
        (4, 0.1, 0.0, 0.0, 0.0),
    ]


def test_summary_statistics_match_pandas(spark, any_size):
    groups = long_tailed_samples()
    freq_df = make_frequency_table(spark, groups)
    summary = summarize(
        freq_df, GROUP_KEYS, {"p0": 0.0, "p5": 0.05, "median": 0.5, "p100": 1.0}
    )
    expected = []
    for g, xs in groups.items():
        shifted = pd.Series(xs - xs.min())
        quantiles = np.quantile(xs, [0, 0.05, 0.5, 1])
        expected.append(
            (g, *quantiles, xs.mean(), shifted.std(), round(shifted.skew(), 6))
        )
    stat_columns = ["p0", "p5", "median", "p100", "mean", "std", F.round("skew", 6)]
    assert_rows(summary.select("g", *stat_columns), expected)
    assert_rows(
        median_absolute_deviations(freq_df, summary, GROUP_KEYS),
        [(g, np.median(abs(xs - np.median(xs)))) for g, xs in groups.items()],
    )


@pytest.mark.parametrize("sort_limit", ["4m", "0"], ids=["by sorting", "by selection"])
@hypothesis_settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    samples=st.lists(st.lists(st.floats(-1e6, 1e6, width=32), min_size=1), min_size=12)
)
def test_quartiles_match_numpy_for_arbitrary_values(spark, samples, sort_limit):
    groups = {str(i): xs for i, xs in enumerate(samples)}
    with settings(spark, {"spark.hectoscope.maxSortBytes": sort_limit}):
        summary = summarize(make_frequency_table(spark, groups), GROUP_KEYS).select(
            "g", "q1", "median", "q3"
        )
    assert_rows(
        summary, [(g, *np.percentile(xs, [25, 50, 75])) for g, xs in groups.items()]
    )


def test_running_totals_split_large_group_across_partitions(spark):
    df = spark.range(40_000).selectExpr("'all' AS g", "id AS value", "2L AS n")
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "16"}):
        ranked = running_totals(df, GROUP_KEYS, ["value"])
        ranked = ranked.withColumn("task", F.spark_partition_id()).toPandas()
    assert (ranked.n_before == 2 * ranked.value).all() and (
        ranked.n_total == 80_000
    ).all()
    assert ranked.task.value_counts().max() < len(ranked) / 3


def test_count_below_is_equal_for_tied_values(spark, any_size):
    counts = count_below(
        make_df(spark, {"a": [5, 0, -0.0, 7, 5, None]}), {"up": "x", "down": "-x"}
    )
    assert_rows(
        counts.drop("g"),
        [
            (0.0, 0, 3),
            (0.0, 0, 3),
            (5.0, 2, 1),
            (5.0, 2, 1),
            (7.0, 4, 0),
            (None, None, None),
        ],
    )


def test_mode_breaks_ties_by_smallest_value(spark):
    assert_rows(
        modes(make_frequency_table(spark, {"a": [3, 3, 1, 1, 2]}), GROUP_KEYS),
        [("a", 1.0)],
    )


def test_iqr_fences_and_whiskers_match_known_values(spark):
    freq_df = make_frequency_table(spark, ONE_OUTLIER | {"short whisker": [0, 0, 0, 8]})
    summary = summarize(freq_df, GROUP_KEYS)
    fences = outlier_summary(freq_df, summary, GROUP_KEYS).where("g = 'a'")
    outlier_stats = fences.select("lower", "upper", "outliers", "pct_outliers")
    assert_rows(outlier_stats, [(-1.5, 8.5, 1, 16.67)])
    assert_rows(
        box_plot_stats(freq_df, summary, GROUP_KEYS).select(
            "g", "whisker_low", "whisker_high", "n_outliers"
        ),
        [("a", 1.0, 5.0, 1), ("short whisker", 0.0, 2.0, 1)],
    )


def test_first_outliers_are_ordered_by_label_with_nulls_last(spark):
    rows = [
        (10, 50.0),
        (9, 60.0),
        (None, 40.0),
        (1, 5.0),
        (2, inf),
        (3, nan),
        (9, -7.0),
    ]
    df = literal_frame(spark, rows, label="int", x="double")
    assert_rows(
        first_outliers(df, "label", {"x": (0.0, 5.0)}, 3),
        [("x", 1, "9", -7.0), ("x", 2, "9", 60.0), ("x", 3, "10", 50.0)],
    )


def test_trim_outliers_matches_reference_implementation(spark, any_size):
    groups = long_tailed_samples() | {"single": np.array([3.0])}
    groups["continuous"] = groups["continuous"][:150]
    expected = []
    for g, xs in groups.items():
        inliers, passes = xs, 0
        while True:
            q1, q3 = np.percentile(inliers, [25, 75])
            in_bounds = (inliers >= q1 - 1.5 * (q3 - q1)) & (
                inliers <= q3 + 1.5 * (q3 - q1)
            )
            if in_bounds.all():
                break
            inliers, passes = inliers[in_bounds], passes + 1
        expected.append(
            (
                g,
                len(xs),
                len(inliers),
                passes,
                inliers.min(),
                inliers.max(),
                inliers.mean(),
            )
        )
    assert max(row[3] for row in expected) > 1
    with settings(spark, {"spark.hectoscope.maxArrowGroupBytes": "1k"}):
        assert_rows(
            trim_outliers(make_frequency_table(spark, groups), GROUP_KEYS), expected
        )


def test_histogram_keeps_empty_bins_and_pads_zero_width_range(spark):
    counts = histogram(
        make_frequency_table(spark, ONE_OUTLIER | {"b": [2, 2]}), GROUP_KEYS, bins=3
    )
    assert_rows(
        counts,
        [("a", 0, 1.0, 34.0, 5), ("a", 1, 34.0, 67.0, 0), ("a", 2, 67.0, 100.0, 1)]
        + [
            ("b", 0, 1.5, 11 / 6, 0),
            ("b", 1, 11 / 6, 13 / 6, 2),
            ("b", 2, 13 / 6, 2.5, 0),
        ],
    )


def test_kde_matches_known_values_and_skips_constant_groups(spark):
    freq_df = make_frequency_table(spark, {"a": [1, 2, 3], "constant": [2, 2]})
    curve = kernel_density(
        freq_df, summarize(freq_df, GROUP_KEYS), GROUP_KEYS, points=3
    ).collect()
    (midpoint,) = [point for point in curve if point.i == 1]
    assert midpoint.x == 2
    assert (midpoint.bandwidth, midpoint.density) == pytest.approx(
        (0.802742, 0.318156), 1e-5
    )


def test_kde_is_exact_in_extreme_tails(spark, any_size):
    xs = np.append(np.random.default_rng(2).normal(size=4000), 90.0)
    freq_df = make_frequency_table(spark, {None: xs})
    curve = kernel_density(
        freq_df, summarize(freq_df, GROUP_KEYS), GROUP_KEYS
    ).toPandas()
    expected = exact_kde(xs, curve.x)
    assert len(curve) == 200 and (expected == 0).any()
    np.testing.assert_allclose(
        curve.density, np.where(expected < 1e-300, 0, expected), rtol=1e-9
    )


def test_approximate_kde_is_within_error_bound(spark):
    rng = np.random.default_rng(3)
    spike = np.append(rng.normal(5.02, 0.002, 6000), [0.01, 9.99])
    groups = {
        "smooth": rng.gamma(2, 1, 6000),
        "spike": spike,
        "pair": np.array([1.0, 2.0]),
    }
    df = make_df(spark, groups | {"one": [1, 1, nan]})
    curves = kernel_density_from_rows(df, GROUP_KEYS, "x", 3.0, APPROXIMATE).toPandas()
    assert set(curves.g) == set(groups)
    for g, curve in curves.groupby("g"):
        expected = exact_kde(groups[g], curve.x)
        assert len(curve) == 200
        assert abs(curve.density - expected).max() <= 0.01 * expected.max()
