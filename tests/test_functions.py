"""Test column selection, period codes and numeric expressions."""

from __future__ import annotations

from datetime import date
from math import inf, nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hectoscope.functions.columns import charted_columns, numeric_columns
from hectoscope.functions.frames import literal_frame
from hectoscope.functions.numeric import (
    equal_width_bin,
    finite,
    nan_to_null,
    null_flag_sql,
    pack_null_flags,
    percent,
)
from hectoscope.functions.periods import (
    add_months,
    first_day,
    is_valid_month,
    month_number,
    period_code,
)
from hectoscope.settings import parse_bytes
from hectoscope.sources.staging import DISTRICTS, SALES, SCHEMAS
from tests.support import assert_rows


def test_numeric_columns_include_ids_and_exclude_booleans(spark):
    df = literal_frame(
        spark, [], id="int", flag="boolean", price="decimal(9,2)", xs="array<int>"
    )
    assert numeric_columns(df) == ["id", "price"]


def test_charted_columns_exclude_names_containing_id_unless_requested(spark):
    districts = literal_frame(spark, [], **SCHEMAS[DISTRICTS])
    measures = ["indice_gse", "n_habitantes", "n_ptos_interes", "superficie_km2"]
    assert charted_columns(districts) == measures
    assert charted_columns(districts, ["densidad_hab", "absent"]) == [
        *measures,
        "densidad_hab",
    ]
    assert charted_columns(literal_frame(spark, [], **SCHEMAS[SALES])) == []


def test_chart_column_limit_applies_before_name_filter(spark):
    wide_df = literal_frame(
        spark, [], SKU="int", **{f"x{i}": "double" for i in range(60)}
    )
    assert charted_columns(wide_df) == [f"x{i}" for i in range(49)]


def test_only_valid_period_codes_convert_to_dates(spark):
    invalid = [202113, 202100, 20211, 0, -202301, 189912, 210001]
    codes = literal_frame(
        spark, [(code,) for code in [190001, 202402, None, *invalid]], p="int"
    )
    assert_rows(
        codes.select("p", is_valid_month("p"), first_day("p")),
        [
            (190001, True, date(1900, 1, 1)),
            (202402, True, date(2024, 2, 1)),
            (None, None, None),
        ]
        + [(code, False, None) for code in invalid],
    )


def test_strict_first_day_raises_on_invalid_code_but_allows_null(spark):
    null_df = literal_frame(spark, [(None,)], p="int")
    assert_rows(null_df.select(first_day("p", strict=True)), [(None,)])
    with pytest.raises(PySparkException, match="no month: 202113"):
        literal_frame(spark, [(202113,)], p="int").select(
            first_day("p", strict=True)
        ).collect()


def test_month_arithmetic_crosses_year_boundary(spark):
    december = literal_frame(spark, [(202312,)], p="int")
    next_month = december.select((month_number("p") + 1).alias("m")).select(
        period_code("m")
    )
    assert_rows(next_month, [(202401,)])
    assert (add_months(202312, 6), add_months(202403, -5)) == (202406, 202310)
    with pytest.raises(ValueError):
        add_months(202313, 1)


def test_nan_is_missing_and_infinity_is_not(spark):
    df = literal_frame(
        spark, [(1.0,), (nan,), (inf,), (None,)], **{"a.b `c`": "double"}
    )
    assert_rows(nan_to_null(df), [(1.0,), (None,), (inf,), (None,)])
    assert_rows(df.select(finite("a.b `c`")), [(1.0,), (None,), (None,), (None,)])


def test_percent_rounds_half_to_even(spark):
    counts = literal_frame(
        spark, [(1, 800), (3, 800), (107, 4000), (0, 0)], k="int", n="int"
    )
    assert_rows(counts.select(percent("k", "n")), [(0.12,), (0.38,), (2.68,), (None,)])


def test_last_bin_includes_upper_bound_and_constant_maps_to_middle_bin(spark):
    rows = [
        (0.0, 0.0, 5.0),
        (2.5, 0.0, 5.0),
        (5.0, 0.0, 5.0),
        (7.0, 7.0, 7.0),
        (None, 0.0, 5.0),
    ]
    df = literal_frame(spark, rows, x="double", lo="double", hi="double")
    assert_rows(
        df.select("x", equal_width_bin("x", "lo", "hi", 10)),
        [(0.0, 0), (2.5, 5), (5.0, 9), (7.0, 5), (None, None)],
    )


def test_null_flags_round_trip_across_multiple_bitmask_words(spark):
    names = [f"c{i}" for i in range(130)]
    null_indices = {0, 62, 63, 129}
    row = [None if i in null_indices else i for i in range(130)]
    flags = pack_null_flags(names)
    packed = literal_frame(spark, [row], **dict.fromkeys(names, "int")).withColumns(
        flags
    )
    positions = packed.select(*flags, F.expr("explode(sequence(0, 129)) AS i"))
    flagged = positions.filter(f"{null_flag_sql(flags, 'i')} = 1").select("i")
    assert_rows(flagged, [(i,) for i in null_indices])


@pytest.mark.parametrize(
    ("text", "size"),
    [("10485760b", 10 * 2**20), ("10MB", 10 * 2**20), ("1k", 1024), ("-1", -1)],
)
def test_parse_bytes_accepts_spark_size_strings(text, size):
    assert parse_bytes(text) == size
