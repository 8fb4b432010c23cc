"""Test data profiling on generic tables, independent of the sales schema."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from math import inf, nan, sqrt

import numpy as np
import pandas as pd
import pytest

from hectoscope.functions.frames import literal_frame
from hectoscope.operators import blocks
from hectoscope.operators.contingency import associations, interactions
from hectoscope.operators.correlation import correlations, linear_correlations
from hectoscope.operators.profiler import Profiler
from hectoscope.operators.quality import flag_duplicates, count_duplicate_keys
from hectoscope.sources.reports import publish_report
from tests.support import assert_rows, assert_same_table, metered, settings


def test_correlations_match_known_values_with_ties_and_nulls(spark):
    rows = [(1, 10, 7), (2, 30, 7), (2, 20, 7), (3, 20, 7), (4, None, 7)]
    df = literal_frame(spark, rows, x="int", y="int", z="int")
    assert_rows(
        correlations(df),
        [("x", "y", 4, 0.5, 0.5), ("x", "z", 5, None, None), ("y", "z", 4, None, None)],
    )


def test_pairwise_correlations_match_pandas(spark, any_size, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 70)
    rng = np.random.default_rng(4)
    base = rng.normal(size=600)
    pdf = pd.DataFrame(
        {
            "smooth": np.exp(base),
            "noisy": base + rng.normal(size=600),
            "tied": np.round(base),
            "flag": (base > 1) * 1.0,
            "absent": nan,
        }
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    pdf.loc[:3, "noisy"] = inf
    pdf.loc[130:220] = nan
    df = literal_frame(spark, pdf.values.tolist(), **dict.fromkeys(pdf, "double"))

    expected = []
    for a, b in ((a, b) for a in pdf for b in pdf if a < b):
        valid_pairs = pdf[[a, b]].replace(inf, nan).dropna()
        coefficients = [
            x.corr().iloc[0, 1] if len(valid_pairs) else None
            for x in (valid_pairs, valid_pairs.rank())
        ]
        expected.append((a, b, len(valid_pairs), *coefficients))
    assert_rows(correlations(df), expected)
    assert_rows(linear_correlations(df), [row[:4] for row in expected])


def test_spearman_ranks_large_columns_without_shuffling_one_row_per_value(spark):
    columns = [
        "sin(id) AS x",
        "if(id % 9 = 0, null, id * 7919 % 30011) AS y",
        "-sqrt(id) AS z",
    ]
    df = spark.range(40_000, numPartitions=4).selectExpr(*columns)
    with settings(spark, {"spark.hectoscope.maxArrowGroupBytes": "256k"}), metered(
        spark
    ) as metrics:
        result = correlations(df).select("col_a", "col_b", "spearman").toArrow()
    expected = df.toPandas().corr("spearman")
    assert_rows(result, [(a, b, expected[a][b]) for a, b in ("xy", "xz", "yz")])
    assert metrics["shuffled"] < 4000


def test_tied_values_share_rank_when_blocks_exceed_arrow_group_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 4)
    df = spark.range(600, numPartitions=2).selectExpr(
        "if(id % 4 > 0, 250, id) AS x", "id % 7 AS y"
    )
    with settings(spark, {"spark.hectoscope.maxArrowGroupBytes": "1k"}):
        result = correlations(df).select("spearman")
    assert_rows(result, [(df.toPandas().corr("spearman").x.y,)])


def test_block_based_profile_matches_row_based_results(spark):
    rows = [
        (inf, 2**63 - 1, "a"),
        (-inf, 2**63 - 2, "a"),
        (inf, -(2**63), None),
        (nan, None, ""),
    ]
    rows += [(0.0, 0, "b"), (-0.0, 0, "b"), (None, 1, "a"), (1.5, None, "b")]
    datasets = {"d": spark.createDataFrame(rows, "x double, y bigint, t string")}
    profiler = Profiler(datasets)
    sections = dict(Profiler(datasets).profile_sections())
    assert_same_table(sections["frequencies"](), profiler.frequencies())
    assert_same_table(
        sections["associations"]().drop("dataset"), profiler.associations("d")
    )


def test_cramers_v_counts_empty_cells(spark):
    rows = (
        [("a", "x", 1.0)] * 3
        + [("a", "y", 1.0)]
        + [("b", "y", 1.0)] * 4
        + [(None, "x", nan)]
    )
    df = literal_frame(spark, rows, p="string", q="string", constant="double")
    result = associations(df, ["p", "q"], {"constant": (1.0, 1.0)}).where("col_a = 'p'")
    assert_rows(
        result, [("p", "q", 8, 2, 2, sqrt(4.8 / 8)), ("p", "constant", 8, 2, 1, None)]
    )


def test_interaction_grid_bounds_use_pairwise_complete_rows(spark):
    df = literal_frame(
        spark, [(0.0, 3.0), (10.0, 3.0), (1000.0, None)], x="double", y="double"
    )
    assert_rows(
        interactions(df, [("x", "y")]), [("x", "y", 0, 5, 1), ("x", "y", 9, 5, 1)]
    )


def test_top_values_for_high_cardinality_column(spark, any_size):
    df = spark.range(500).selectExpr("if(id >= 498, 400, id) AS x")
    top_values = (
        Profiler({"d": df}).frequencies().select("kind", "rank", "value_integer")
    )
    expected = {
        "common": [400, *range(9)],
        "smallest": range(10),
        "largest": range(497, 487, -1),
    }
    assert_rows(
        top_values,
        [(kind, *entry) for kind, xs in expected.items() for entry in enumerate(xs, 1)],
    )


def test_duplicate_key_check_counts_extra_rows_and_treats_nulls_as_equal(spark):
    rows = [(1, None, nan), (1, None, None), (1, None, None)]
    rows += [(1, 2, 1.0), (3, 3, 1.0), (3, 3, None)]
    df = literal_frame(spark, rows, a="int", b="int", x="double")
    assert_rows(count_duplicate_keys(df, ["a", "b"]), [(6, 3, 2, 1)])


def test_flag_duplicates_marks_all_but_first_row_per_key(spark, any_size):
    df = literal_frame(
        spark, [(3, None), (1, None), (2, "a"), (9, None)], id="int", k="string"
    )
    flagged = flag_duplicates(df, ["k"], "id", "again").select("id", "again")
    assert_rows(flagged, [(1, False), (2, False), (3, True), (9, True)])


@pytest.fixture(scope="module")
def report(spark):
    """Profile mixed-type columns whose names collide with profiler columns or need quoting."""
    schema = """value double, n int, `a.b c` decimal(6,2), dataset string, row boolean, day date,
                tags map<string, int>, `q``r` float"""
    first = (1.0, 1, Decimal("1.50"), "uno dos", True, date(2024, 1, 1), {"k": 1}, 0.5)
    second = (nan, 2, Decimal("2.50"), "", False, None, None, nan)
    third = (None, 9, None, "\U0001f37a dos", None, None, {}, 1.5)
    datasets = {
        "mixed/one": spark.createDataFrame([first, first, second, third], schema),
        "only text": literal_frame(spark, [("x",), (None,)], t="string"),
        "no rows": literal_frame(spark, [], x="double", y="int", t="string"),
    }
    profiler = Profiler(datasets)
    sections = profiler.review_sections() + profiler.description_sections()
    sections += profiler.chart_sections() + profiler.profile_sections()
    return publish_report(spark, sections, None, "mixed_tables")


def test_overview_supports_arbitrary_schemas(report):
    assert_rows(
        report.read("overview"),
        [
            ("mixed/one", 4, 8, 4, 1, 8, 0.25, 1),
            ("only text", 2, 1, 0, 1, 1, 0.5, 0),
            ("no rows", 0, 3, 2, 1, 0, None, 0),
        ],
    )


def test_nan_and_null_are_both_missing(report):
    column_stats = (
        report.read("schema").where("col = 'value'").select("nunique", "null_pct")
    )
    assert_rows(column_stats, [(1, 50.0)])
    assert_rows(
        report.read("nulos").where("col = 'value'").select("null_pct"), [(0.5,)]
    )


def test_text_length_is_measured_in_code_points(report):
    lengths = (
        report.read("text_lengths").where("col = 'dataset'").drop("dataset", "col")
    )
    assert_rows(lengths, [(4, 1, 0, 7, 4.75, 6.0)])
    words = report.read("text_tokens").where("col = 'dataset' AND kind = 'word'")
    expected = [(1, "dos", 3), (2, "uno", 2), (3, "\U0001f37a", 1)]
    assert_rows(words.select("rank", "token", "n"), expected)


def test_missing_patterns_list_columns_in_sorted_order(report):
    patterns = report.read("missing_patterns").where("dataset = 'mixed/one'")
    assert_rows(
        patterns.select("pattern", "share"),
        [("", 0.5), ("day,q`r,tags,value", 0.25), ("a.b c,day,row,value", 0.25)],
    )


def test_ranks_are_exact_when_range_count_exceeds_task_limit(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 20)
    columns = [
        "hash(id) AS a",
        "id % 3 AS b",
        "nullif(id % 50, 7) AS c",
        "c * c % 11 AS d",
    ]
    df = spark.range(900).selectExpr(*columns)
    expected = df.toPandas().corr("spearman")
    with settings(spark, {"spark.hectoscope.maxArrowGroupBytes": "2k"}):
        result = correlations(df).select("col_a", "col_b", "spearman")
    assert_rows(
        result, [(a, b, expected[a][b]) for a in "abcd" for b in "abcd" if a < b]
    )


def test_decimals_keep_full_precision(spark, any_size):
    ids = [Decimal(10**19 + offset) for offset in range(-2, 3)]
    profiler = Profiler(
        {"d": spark.createDataFrame([(x,) for x in ids], "id decimal(20)")}
    )
    assert profiler.dictionary().first().nunique == 5
    assert [row.alert for row in profiler.alerts().collect()] == ["unique"]
    largest = profiler.frequencies().where("kind = 'largest'").orderBy("rank").collect()
    assert [Decimal(row.value_text) for row in largest] == ids[::-1]


def test_datetime_statistics_are_independent_of_session_time_zone(spark, any_size):
    # The second timestamp falls in a daylight saving time gap in the session time zone.
    times = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2024, 9, 8, 0, 30),
        None,
    ]
    dates = [date(2024, 9, 8), date(2024, 9, 8), date(2024, 9, 9)]
    schema = "t timestamp_ntz, d date, no timestamp"
    df = spark.createDataFrame(zip(times, dates, [None] * 3), schema)
    with settings(spark, {"spark.sql.session.timeZone": "America/Santiago"}):
        stats = {row.col: row[2:] for row in Profiler({"x": df}).times().collect()}
    low, *quartiles, high = (
        times[0] + (times[1] - times[0]) * step / 4 for step in range(5)
    )
    assert stats["t"] == (
        2,
        1,
        2,
        *(f"{x:%F %T}" for x in (low, *quartiles, high, quartiles[1])),
    )
    hours = ["08 00", "08 00", "08 00", "08 12", "09 00", "08 08"]
    assert stats["d"] == (3, 0, 2, *(f"2024-09-{hour}:00:00" for hour in hours))
    assert stats["no"] == (0, 3, 0, *[None] * 6)


def test_top_duplicate_rows_distinguish_null_positions_and_break_ties_by_value(
    spark, any_size
):
    rows = [(1, None), (None, 1), *[(n, 0) for n in range(12)] * 2, (11, 0)]
    result = Profiler(
        {"d": literal_frame(spark, rows, n="int", key="int")}
    ).notable_rows("d")
    expected = [(1, 11, 3), *((n + 2, n, 2) for n in range(9))]
    assert_rows(
        result.where("kind = 'repeated'").select("rank", "row.n", "n").toDF(*"abc"),
        expected,
    )
