"""The five datasets of the study: three dimensions, beer sales and non-alcoholic sales."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.frames import Datasets, literal_frame, union_with_label
from hectoscope.functions.numeric import nan_to_null
from hectoscope.operators.profiler import Profiler
from hectoscope.operators.quality import non_null_counts
from hectoscope.session import run_in_parallel
from hectoscope.sources.commits import new_result
from hectoscope.sources.jdbc import Database
from hectoscope.sources.scratch import materialize, write_parquet
from hectoscope.sources.staging import (
    CUSTOMERS,
    DISTRICTS,
    INDICATORS,
    ROW_KEY,
    SALES,
    SCHEMAS,
    Source,
    has_table,
    read_raw_table,
    read_table,
    register_views,
    table_path,
)

# id_categoria values, keyed by dataset name suffix.
BEER = 1
NON_ALCOHOLIC = 3
CATEGORIES = {"cervezas": BEER, "analcoholicos": NON_ALCOHOLIC}
SALES_DATASETS = {f"ventas_{name}": code for name, code in CATEGORIES.items()}

# Maps each dimension dataset to its staging table.
DIMENSIONS = {"clientes": CUSTOMERS, "barrios": DISTRICTS, "macro_vars": INDICATORS}

# Staging tables required by the study.
STUDY_TABLES = (SALES, *DIMENSIONS.values())

FAMILY_RANGE_STATEMENT = """
    SELECT row_id, tipo_mix, liq_um
    FROM venta_historica
    WHERE tipo_mix = :family AND liq_um > :low AND liq_um < :high
"""
FAMILY_RANGE_PARAMETERS = {"family": "GASEOSAS", "low": 0, "high": 10}

MONTHLY_SALES_STATEMENT = """
    SELECT "id_periodo" AS periodo, "id_categoria", CAST(COUNT(*) AS BIGINT) AS cantidad_ventas,
           CAST(COUNT(DISTINCT "id_cliente") AS BIGINT) AS n_customers,
           CAST(COUNT(CASE WHEN "liq_um" < 0 THEN 1 END) AS BIGINT) AS n_negative,
           SUM("liq_um") AS venta_hecto_litros
    FROM stg.venta_historica
    GROUP BY "id_periodo", "id_categoria"
"""


def read_sales(spark: SparkSession, source: Source, *categories: int) -> DataFrame:
    """Read the sales history as stored, optionally filtered to the given categories."""
    sales = read_table(spark, source, SALES)
    return (
        sales.filter(F.col("id_categoria").isin(*categories)) if categories else sales
    )


def read_sales_datasets(spark: SparkSession, source: Source) -> Datasets:
    """Read the two sales datasets, including their row key."""
    return {
        name: read_sales(spark, source, code) for name, code in SALES_DATASETS.items()
    }


def per_sales_dataset(category_stats: DataFrame) -> DataFrame:
    """Map metrics by ``id_categoria`` to one row per sales ``dataset``, null for empty datasets."""
    spark = category_stats.sparkSession
    names = literal_frame(
        spark, SALES_DATASETS.items(), dataset="string", id_categoria="int"
    )
    return names.join(category_stats, "id_categoria", "left").drop("id_categoria")


def read_datasets(spark: SparkSession, source: Source, keyed: bool = False) -> Datasets:
    """Read all five datasets. The sales datasets include their row key only if ``keyed`` is set."""
    dimensions = {
        name: read_table(spark, source, table) for name, table in DIMENSIONS.items()
    }
    sales = read_sales_datasets(spark, source)
    return dimensions | {
        name: df if keyed else df.drop(ROW_KEY) for name, df in sales.items()
    }


def dataset_profiler(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str] = (),
    row_key: str | None = None,
) -> Profiler:
    """Create a profiler for the given source ``tables``, or for the five datasets by default.

    When ``tables`` is given, every column except ``row_key`` is treated as data.
    """
    if not tables:
        return Profiler(read_datasets(spark, source, keyed=True), ROW_KEY)
    return Profiler(
        {name: read_raw_table(spark, source, name) for name in tables}, row_key
    )


def scan_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Union the three dimension tables, filling missing columns with null."""
    columns = {
        col: dtype
        for table in DIMENSIONS.values()
        for col, dtype in SCHEMAS[table].items()
    }

    def align_schema(table: str) -> DataFrame:
        return read_table(spark, source, table).selectExpr(
            *(
                col if col in SCHEMAS[table] else f"{t}(null) AS {col}"
                for col, t in columns.items()
            )
        )

    return union_with_label(
        {name: align_schema(table) for name, table in DIMENSIONS.items()}
    )


def scan_sales(spark: SparkSession, source: Source, category: int = BEER) -> DataFrame:
    """Return the six business columns of one category's sales."""
    return nan_to_null(read_sales(spark, source, category).drop(ROW_KEY))


def scan_database_sales(
    spark: SparkSession, source: Database | None = None
) -> DataFrame:
    """Read beer and non-alcoholic sales, pushing the category filter down to the database.

    If ``source`` is omitted, the connection details and credentials come from the session config.
    """
    return read_sales(spark, source or Database.from_config(spark), BEER, NON_ALCOHOLIC)


def copy_tables(
    spark: SparkSession, source: Source, tables: Sequence[str], output_dir: str
) -> None:
    """Copy ``tables`` to a new directory usable as a source, partitioning sales by category."""

    def copy_table(name: str) -> None:
        partition_cols = ["id_categoria"] if name == SALES else []
        read_table(spark, source, name).write.parquet(
            table_path(output_dir, name), partitionBy=partition_cols
        )

    run_in_parallel(spark, [partial(copy_table, name) for name in tables])


def stage_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Copy the staging tables to a Parquet directory that other jobs can use as their source.

    Most jobs scan sales several times, so staging reduces database load. Sales are partitioned by
    category, so each sales dataset reads only its own files. Only the deliveries table is optional;
    if any other table is missing, the job fails and the previous copy remains current.
    """
    tables = [name for name in SCHEMAS if has_table(spark, source, name)]
    if missing := [name for name in STUDY_TABLES if name not in tables]:
        raise FileNotFoundError(f"{source} lacks the tables {', '.join(missing)}")
    with new_result(spark, output, "stage_tables") as output_dir:
        copy_tables(spark, source, tables, output_dir)
    staged = {name: read_table(spark, output_dir, name) for name in tables}
    counts = {name: df.selectExpr("count(*) AS n_rows") for name, df in staged.items()}
    return union_with_label(counts, "tabla").withColumn("source", F.lit(output_dir))


def extract_datasets(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each dataset to its own directory and report its shape, types and non-null counts.

    The only transformation is replacing NaN with null. Statistics come from the written copies.
    """
    datasets = read_datasets(spark, source)
    with new_result(spark, output, "extract_datasets") as output_dir:
        writes = [
            partial(write_parquet, nan_to_null(df), f"{output_dir}/{name}")
            for name, df in datasets.items()
        ]
        written_dfs = run_in_parallel(spark, writes)
    return non_null_counts(dict(zip(datasets, written_dfs)))


def sql_query(
    spark: SparkSession,
    source: Source,
    statement: str = FAMILY_RANGE_STATEMENT,
    parameters: Mapping[str, object] = FAMILY_RANGE_PARAMETERS,
) -> DataFrame:
    """Run an ad hoc SQL query against the staging tables, registered as views of the same name.

    ``:name`` markers are bound to ``parameters``, never interpolated into the SQL. The default
    statement selects one product family's sales within an exclusive volume range.
    """
    register_views(spark, source, f"{statement} {parameters}")
    return spark.sql(statement, args=dict(parameters))


def database_statement(
    spark: SparkSession,
    source: Database | None = None,
    statement: str = MONTHLY_SALES_STATEMENT,
) -> DataFrame:
    """Push a native SQL query down to the database, so that only its result is transferred.

    The query runs once, eagerly, and its result is materialized with lowercase column names. If
    ``source`` is omitted, the connection comes from the session config. The default statement
    returns row, customer and negative-row counts and total volume per month and category.
    """
    # Spark wraps the statement in a subquery, which a trailing semicolon or comment would break.
    query = statement.strip().removesuffix(";") + "\n/* end */"
    result = (source or Database.from_config(spark)).query(spark, query)
    return materialize(result.toDF(*map(str.lower, result.columns)))
