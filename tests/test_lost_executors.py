"""Test that plans that sample, salt or number rows stay correct after stage retries."""

from __future__ import annotations

import pytest

from hectoscope.definitions import sql_definition
from hectoscope.jobs import JOBS
from tests.support import LARGE_DATA_CONF, assert_same_table, run_sql, settings


@pytest.mark.parametrize(
    "name", ["enrich_sales", "volume_drift", "feature_target_correlations"]
)
def test_results_are_correct_after_shuffle_output_loss(
    spark, awkward, losing_shuffle_output, name
):
    with settings(spark, LARGE_DATA_CONF):
        result = JOBS[name](spark, awkward).toArrow()
    assert_same_table(result, run_sql(awkward, sql_definition(name)))
