"""Test panel features and joins against hand-computed values."""

from __future__ import annotations

import logging
from math import nan

import pytest

from hectoscope.plans import enrichment, features, negatives, trends
from hectoscope.plans.features import LOOK_AHEAD_COLUMNS, TARGET
from tests.support import (
    assert_rows,
    assert_same_table,
    beer_sales,
    month_range,
    write_source,
)

IRREGULAR, DORMANT, SQUARES = 1, 2, 3
IRREGULAR_MONTHS = {
    202311: 0,
    202312: 5,
    202401: -2,
    202404: 3,
    202405: 0,
    202406: 4,
    202412: 1,
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    sales = [
        (IRREGULAR, period, float(volume))
        for period, volume in IRREGULAR_MONTHS.items()
    ]
    sales += [
        (DORMANT, period, float(i == 0))
        for i, period in enumerate(month_range(202001, 15))
    ]
    sales += [
        (SQUARES, period, float(i * i))
        for i, period in enumerate(month_range(202001, 30), 1)
    ]
    return write_source(
        tmp_path_factory.mktemp("panel"), venta_historica=beer_sales(*sales)
    )


@pytest.fixture(scope="module")
def panel(spark, source):
    return features.beer_panel(spark, source).collect()


def get_customer_series(rows, customer_id, column):
    customer_rows = sorted(
        (row for row in rows if row.id_cliente == customer_id),
        key=lambda r: r.id_periodo,
    )
    return [row[column] for row in customer_rows]


def test_panel_windows_are_row_based(panel):
    assert get_customer_series(panel, IRREGULAR, "volumen_sem") == [
        0,
        5,
        3,
        6,
        6,
        10,
        11,
    ]
    assert get_customer_series(panel, IRREGULAR, "volumen_dif1") == [
        None,
        5,
        -7,
        5,
        -3,
        4,
        -3,
    ]
    assert get_customer_series(panel, IRREGULAR, "compra") == [0, 1, 0, 1, 0, 1, 1]
    assert get_customer_series(panel, IRREGULAR, "F_12m") == [0, 1, 1, 2, 2, 3, 4]
    assert get_customer_series(panel, IRREGULAR, TARGET) == [11] + [None] * 6


def test_r_counts_remaining_purchases_and_resets_after_twelve_inactive_rows(panel):
    assert get_customer_series(panel, IRREGULAR, "R") == [12, 4, 4, 3, 3, 2, 1]
    assert get_customer_series(panel, DORMANT, "R") == [1] * 13 + [12] * 2
    assert get_customer_series(panel, DORMANT, "F_12m") == [1] * 12 + [0] * 3


def test_differences_and_lags_use_correct_row_offsets(panel):
    assert (
        get_customer_series(panel, SQUARES, "volumen_dif1_dif12")
        == [None] * 13 + [24] * 17
    )
    assert get_customer_series(panel, SQUARES, "ar_mes3") == [None] * 16 + [24] * 14
    assert get_customer_series(panel, SQUARES, "ar3")[23:25] == [None, 138]
    target = get_customer_series(panel, SQUARES, TARGET)
    assert (target[0], target[23], target[24]) == (138, 1764, None)


def test_recency_counts_calendar_months(spark, source):
    rows = features.recency_months(spark, source).collect()
    assert get_customer_series(rows, IRREGULAR, "recency_months") == [
        12,
        0,
        1,
        0,
        1,
        0,
        0,
    ]
    assert get_customer_series(rows, DORMANT, "recency_months") == [*range(13), 12, 12]


def test_calendar_feature_windows_are_month_based(spark, source):
    rows = features.calendar_feature_table(spark, source).collect()
    assert get_customer_series(rows, IRREGULAR, "id_periodo") == month_range(202311, 14)
    observed = [row for row in rows if row.id_periodo in IRREGULAR_MONTHS]
    assert get_customer_series(observed, IRREGULAR, "volumen_sem") == [
        0,
        5,
        3,
        6,
        6,
        5,
        1,
    ]


def test_gaps_are_measured_in_months(spark, source):
    audit = features.panel_gap_audit(spark, source).filter(f"id_cliente = {IRREGULAR}")
    assert_rows(audit, [(IRREGULAR, 202311, 202412, 7, 7, 2, 5, 3)])


def test_future_sales_affect_only_look_ahead_columns(spark, awkward):
    as_of_df = features.beer_panel(spark, awkward, as_of=202206).drop(
        *LOOK_AHEAD_COLUMNS
    )
    full_history_df = (
        features.beer_panel(spark, awkward)
        .filter("id_periodo <= 202206")
        .drop(*LOOK_AHEAD_COLUMNS)
    )
    assert_same_table(as_of_df, full_history_df)


def test_monthly_volume_drops_null_keys_and_sums_missing_values_to_zero(
    spark, tmp_path
):
    sales = beer_sales(
        (None, 202401, 9.0), (1, None, 9.0), (1, 202401, None), (1, 202401, nan)
    )
    source = write_source(tmp_path, venta_historica=sales)
    assert_rows(enrichment.monthly_volume(spark, source), [(1, 1, 202401, 0.0)])


def test_unmatched_customer_joins_to_district_with_null_key(spark, tmp_path):
    source = write_source(
        tmp_path,
        venta_historica=beer_sales((5, 202401, 1.0)),
        info_distritos=[(None, 0.5, 100, 1, 2.0, 50.0)],
    )
    enriched = enrichment.enrich_sales(spark, source)
    assert_rows(
        enriched.select("id_cliente", "id_barrio", "n_habitantes"), [(5, None, 100)]
    )


def test_duplicate_customer_key_fans_out_rows_and_logs_warning(spark, tmp_path, caplog):
    source = write_source(
        tmp_path,
        venta_historica=beer_sales(
            (5, 202401, 1.0), (5, 202402, 1.0), (6, 202401, 1.0)
        ),
        base_clientes=[(5, 1, 1, "ALTO", "BAR", None)] * 2,
    )
    with caplog.at_level(logging.WARNING):
        table = features.feature_table(spark, source)
    assert (table.count(), len(table.columns)) == (5, 38)
    assert "2 surplus rows" in caplog.text


def test_negative_extremes_are_ranked_by_magnitude(spark, tmp_path):
    sales = beer_sales((1, 202401, -5.0), (1, 202402, -1.0), (1, 202403, nan))
    summary = negatives.negative_by_mix(
        spark, write_source(tmp_path, venta_historica=sales)
    )
    assert_rows(summary, [("LAGER", -6.0, -5.0, -1.0, 2)])


def test_trends_exclude_and_report_invalid_periods(spark, tmp_path, caplog):
    source = write_source(
        tmp_path, venta_historica=beer_sales((1, 202401, 2.0), (1, 202413, 3.0))
    )
    with caplog.at_level(logging.WARNING):
        trend_df = trends.trend_series(spark, source)
    assert_rows(trend_df.select("series", "value"), [("volume_1", 2.0)])
    assert "202413" in caplog.text
    assert_rows(trends.invalid_periods(spark, source), [(202413, 1)])
