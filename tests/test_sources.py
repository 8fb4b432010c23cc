"""Tests for reading staging tables from Parquet, catalog and JDBC sources."""

from __future__ import annotations

import re
from contextlib import closing

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hectoscope.functions.numeric import nan_to_null
from hectoscope.plans import datasets, enrichment
from hectoscope.plans.features import build_feature_table
from hectoscope.sources.commits import current_folder
from hectoscope.sources.jdbc import Database
from hectoscope.sources.staging import (
    CUSTOMERS,
    DISTRICTS,
    INDICATORS,
    SALES,
    SCHEMAS,
    SchemaError,
    read_table,
)
from hectoscope.sources.tables import superseded_folders
from hectoscope.streaming import volumes
from tests.support import (
    arrow_table,
    assert_rows,
    assert_same_table,
    beer_sales,
    get_physical_plan,
    settings,
    write_source,
)

DATABASE_ROWS = [
    (-(2**40), 1, None, None, None, None, None),
    (5, 3, 7, 202401, "", 1, -1.5),
    (6, 3, 7, 202401, "", 1, -1.5),
    (7, 2, 7, 202401, "VINOS", 1, 2.0),
    (8, None, 7, 202401, "VINOS", 1, 2.0),
    (2**40, 1, 2**53 + 1, 0, " néctar \U0001f37a " * 4000, 1, 0.1),
]


@pytest.fixture(scope="module")
def database_url(spark):
    """Return the URL of an in-memory Derby database embedded in Spark; no port is opened."""
    url = "jdbc:derby:memory:staging"
    sales_df = spark.createDataFrame(arrow_table(SALES, DATABASE_ROWS))
    sales_df.write.jdbc(f"{url};create=true", f"stg.{SALES}")
    return url


def test_schema_error_lists_missing_columns_and_type_mismatches(spark, tmp_path):
    source = write_source(tmp_path)
    invalid_table = arrow_table(SALES, []).drop_columns(["tipo_mix", "liq_um"])
    invalid_table = invalid_table.append_column("liq_um", pa.array([], pa.string()))
    pq.write_table(invalid_table, f"{source}/{SALES}.parquet")
    with pytest.raises(
        SchemaError, match="tipo_mix is absent; .* liq_um is string, not double"
    ):
        datasets.extract_datasets(spark, source)


def test_read_table_drops_columns_not_in_schema(spark, tmp_path):
    table = arrow_table(SALES, beer_sales((1, 202401, 2.0))).append_column(
        "note", pa.array(["x"])
    )
    pq.write_table(
        table.select(table.column_names[::-1]), tmp_path / f"{SALES}.parquet"
    )
    assert_rows(read_table(spark, str(tmp_path), SALES), beer_sales((1, 202401, 2.0)))


@pytest.mark.parametrize("connections", [1, 3])
def test_jdbc_scan_returns_each_sale_once_for_any_partition_count(
    spark, database_url, connections
):
    config = {"url": database_url, "connections": str(connections)}
    with settings(
        spark, {f"spark.hectoscope.jdbc.{key}": value for key, value in config.items()}
    ):
        sales_df = datasets.scan_database_sales(spark)
    assert_rows(sales_df, [row for row in DATABASE_ROWS if row[1] in (1, 3)])
    assert f"numPartitions={connections}" in get_physical_plan(sales_df)
    assert "*In(id_categoria, [1,3])" in get_physical_plan(sales_df)


def test_feature_table_from_jdbc_matches_parquet(spark, sample):
    url = "jdbc:derby:memory:whole"
    for name in (SALES, CUSTOMERS, DISTRICTS, INDICATORS):
        df = nan_to_null(read_table(spark, sample, name))
        df.write.jdbc(f"{url};create=true", f"stg.{name}")
    assert_same_table(
        build_feature_table(spark, Database(url)), build_feature_table(spark, sample)
    )


def test_staged_copy_is_valid_source_with_category_partition_pruning(spark, awkward):
    (staged_path,) = {
        row.source for row in datasets.stage_tables(spark, awkward).collect()
    }
    for name in SCHEMAS:
        assert_same_table(
            read_table(spark, staged_path, name), read_table(spark, awkward, name)
        )
    plan = get_physical_plan(datasets.scan_sales(spark, staged_path))
    assert re.search(r"PartitionFilters: \[[^]]*id_categoria", plan)
    streamed_df = volumes.stream_monthly_volume(spark, staged_path).drop("n_rows")
    assert_same_table(streamed_df, enrichment.monthly_volume(spark, awkward))


def test_credentials_are_read_from_config_and_hidden_from_repr(spark):
    # The URL and password are dummy values.
    config = {
        "url": "jdbc:postgresql://db.invalid/sales",
        "password": "made-up",
        "schema": "raw",
    }
    with settings(
        spark, {f"spark.hectoscope.jdbc.{key}": value for key, value in config.items()}
    ):
        database = Database.from_config(spark)
    assert (database.schema, database.options) == ("raw", {"password": "made-up"})
    assert "made-up" not in repr(database)
    with pytest.raises(ValueError, match="spark.hectoscope.jdbc.url"):
        Database.from_config(spark)


def test_bound_parameters_prevent_sql_injection(spark, awkward):
    query = "SELECT count(*) > 0 FROM venta_historica WHERE tipo_mix = :family"
    for family, expected in [("\U0001f37a 'x'", True), ("x' OR '1' = '1", False)]:
        assert_rows(
            datasets.sql_query(spark, awkward, query, {"family": family}), [(expected,)]
        )


def test_invalid_source_path_keeps_previous_staged_copy_current(spark, empty, tmp_path):
    output = str(tmp_path / "copy")
    staged_path = datasets.stage_tables(spark, empty, output).first().source
    with pytest.raises(FileNotFoundError, match=f"lacks the tables {SALES}"):
        datasets.stage_tables(spark, str(tmp_path / "mistyped"), output)
    assert (
        current_folder(spark, output) == staged_path
        and superseded_folders(spark, output) == []
    )


@pytest.mark.parametrize("lost", ["liq_um", "row_id"])
def test_required_columns_are_validated_in_every_file(spark, tmp_path, lost):
    source = tmp_path / "a b"
    sales = arrow_table(SALES, beer_sales((1, 202401, 2.0)))
    (source / f"{SALES}.parquet").mkdir(parents=True)
    for part, table in enumerate([sales, sales.select(sales.column_names[::-1])]):
        pq.write_table(table, source / f"{SALES}.parquet/{part}.parquet")
    assert_rows(enrichment.monthly_volume(spark, str(source)), [(1, 1, 202401, 4.0)])
    pq.write_table(sales.drop_columns(lost), source / f"{SALES}.parquet/2.parquet")
    with pytest.raises(SchemaError, match=f"2.parquet .* {lost} is absent"):
        enrichment.monthly_volume(spark, str(source))


@pytest.fixture(scope="module")
def guarded(spark):
    """Return the URL of a database where the dummy user ``analyst`` can read only some tables."""
    url = "jdbc:derby:memory:guarded"
    statements = [
        "CREATE TABLE stg.datos_macro (id_periodo INT, due DATE, final BOOLEAN, note CLOB)",
        "INSERT INTO stg.datos_macro VALUES (1, NULL, TRUE, ''), (NULL, NULL, FALSE, NULL)",
        "CREATE TABLE stg.base_clientes (id_cliente DECIMAL(20))",
        "CREATE TABLE other.hidden (x INT)",
        "GRANT SELECT ON stg.datos_macro TO analyst",
    ]
    system = spark._jvm.java.lang.System
    auth_property = "derby.database.sqlAuthorization"
    system.setProperty(auth_property, "true")
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as conn:
        system.clearProperty(auth_property)
        for statement in statements:
            conn.createStatement().execute(statement)
    return url
