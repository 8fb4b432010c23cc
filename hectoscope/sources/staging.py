"""Declared schemas, readers and schema validation for the staging tables.

A source is a folder containing ``<table>.parquet`` for each table, a :class:`CatalogSchema`, or a
:class:`~hectoscope.sources.jdbc.Database`. No source enforces key or range constraints.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from hectoscope.functions.columns import to_ddl, type_kind
from hectoscope.session import run_in_parallel
from hectoscope.settings import parse_bytes, get_setting
from hectoscope.sizing import estimated_bytes
from hectoscope.sources import files
from hectoscope.sources.footers import one_file_per_schema
from hectoscope.sources.jdbc import Database

SALES = "venta_historica"
DELIVERIES = "venta_entregas"
CUSTOMERS = "base_clientes"
DISTRICTS = "info_distritos"
INDICATORS = "datos_macro"

# Surrogate key of a sale. It is not a business column, so audits and profiles exclude it. It is
# optional in the sales history unless a job needs to identify individual rows.
ROW_KEY = "row_id"

SALE_COLUMNS = {
    "id_categoria": "int",
    "id_cliente": "bigint",
    "id_periodo": "int",
    "tipo_mix": "string",
    "id_sku_venta": "bigint",
    "liq_um": "double",
}

# Columns and types of each staging table, in table order.
SCHEMAS = {
    SALES: {ROW_KEY: "bigint", **SALE_COLUMNS},
    DELIVERIES: {
        "id_entrega": "bigint",
        "emitido_en": "timestamp_ntz",
        ROW_KEY: "bigint",
        **SALE_COLUMNS,
    },
    CUSTOMERS: {
        "id_cliente": "bigint",
        "id_barrio": "bigint",
        "id_comuna": "bigint",
        "segmento": "string",
        "canal": "string",
        "descr_flag_patente": "string",
    },
    DISTRICTS: {
        "id_barrio": "bigint",
        "indice_gse": "double",
        "n_habitantes": "bigint",
        "n_ptos_interes": "bigint",
        "superficie_km2": "double",
        "densidad_hab": "double",
    },
    INDICATORS: {
        "id_periodo": "int",
        "uf": "double",
        "dolar": "double",
        "ipc": "double",
        "imacec": "double",
        "tpm": "double",
        "tasa_desempleo": "double",
    },
}

# Candidate partition columns for parallel JDBC reads of the tables that grow over time.
_PARTITION_COLUMNS = {
    SALES: [ROW_KEY, "id_cliente"],
    DELIVERIES: ["id_entrega"],
    CUSTOMERS: ["id_cliente"],
}


class SchemaError(ValueError):
    """A declared column is missing from a staging table or has the wrong type."""


@dataclass(frozen=True)
class CatalogSchema:
    """A Spark catalog schema in which the staging tables are registered."""

    name: str


Source = str | CatalogSchema | Database

# Maps each Parquet table's path to its last validated fingerprint and its declared columns.
_validation_cache: dict[str, tuple[tuple, Mapping[str, str]]] = {}


def table_path(folder: str, name: str) -> str:
    """Return the path of a staging table's Parquet file or folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, source: Source, name: str) -> bool:
    """Return whether the table exists in the source."""
    if isinstance(source, Database):
        return bool(source.tables(spark, only=name))
    if isinstance(source, CatalogSchema):
        return spark.catalog.tableExists(f"{source.name}.{name}")
    return files.exists(spark, table_path(source, name))


def read_raw_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read any table from the source, inferring the schema from its metadata."""
    if isinstance(source, Database):
        return source.table(spark, name, _PARTITION_COLUMNS.get(name, ()))
    if isinstance(source, CatalogSchema):
        return spark.table(f"{source.name}.{name}")
    return spark.read.parquet(table_path(source, name))


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a staging table with its declared schema, leaving values unchanged, including NaN.

    Raises :class:`SchemaError` if a declared column is missing or has the wrong type, even in a
    single Parquet file. Only the sales history's row key is optional, and it must be in all files
    or none. Database types differ from Spark's, so JDBC columns are cast if the type kind matches.
    """
    if isinstance(source, str):
        path = table_path(source, name)
        modified_at = files.modified_at(spark, path)
        df = spark.read.schema(to_ddl(SCHEMAS[name])).parquet(path)
        uris = sorted(df.inputFiles())
        fingerprint = (
            modified_at,
            hash(tuple(uris)),
            len(uris) > 1 and estimated_bytes(df),
        )
        if path not in _validation_cache or _validation_cache[path][0] != fingerprint:
            _validation_cache[path] = fingerprint, _validate_files(
                spark, name, path, uris
            )
        return df.selectExpr(*_validation_cache[path][1])

    raw_df = read_raw_table(spark, source, name)
    declared = _get_declared_schema(name, ROW_KEY in map(str.lower, raw_df.columns))
    if isinstance(source, Database):
        actual = {
            field.name.lower(): type_kind(field.dataType) for field in raw_df.schema
        }
        _validate_schema(
            name,
            actual,
            {col: type_kind(DataType.fromDDL(t)) for col, t in declared.items()},
        )
    else:
        _validate_schema(name, dict(raw_df.dtypes), declared)
    return raw_df.selectExpr(
        *(f"CAST({col} AS {t}) AS {col}" for col, t in declared.items())
    )


def require_row_key(sales: DataFrame) -> DataFrame:
    """Return ``sales`` unchanged, or raise :class:`SchemaError` if the row key is missing."""
    if ROW_KEY not in sales.columns:
        raise SchemaError(
            f"this job needs the column {ROW_KEY}, which {SALES} does not have"
        )
    return sales


class FileStreamSource:
    """A streaming source for a staging table's incoming Parquet files."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        if not isinstance(folder, str):
            raise TypeError(
                f"only a folder of Parquet files can be streamed, not {folder!r}"
            )
        self._spark = spark
        self._name = name
        self._path = table_path(folder, name)
        self._seen: set[str] = set()
        self.verify_arrivals()

    def verify_arrivals(self) -> None:
        """Validate files added since the last call, raising :class:`SchemaError` on a mismatch."""
        df = self._spark.read.schema(to_ddl(SCHEMAS[self._name])).parquet(self._path)
        current_files = set(df.inputFiles())
        _validate_files(
            self._spark, self._name, self._path, sorted(current_files - self._seen)
        )
        self._seen = current_files

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame with the table's declared schema."""
        path = self._path
        if files.is_file(self._spark, path):
            # The file source requires a folder or a glob, so match a single file with a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self._spark.readStream.schema(to_ddl(SCHEMAS[self._name])).options(
            maxBytesPerTrigger=parse_bytes(
                get_setting(self._spark, "stream.maxBytesPerBatch")
            ),
            # By default, files moved in with a modification time over a week old are skipped.
            maxFileAge="36500d",
        )
        return reader.parquet(path).selectExpr(*SCHEMAS[self._name])


def register_views(spark: SparkSession, source: Source, statement: str) -> None:
    """Register a temp view for each staging table in the source that ``statement`` mentions."""
    for name in SCHEMAS:
        if name in statement.lower() and has_table(spark, source, name):
            read_table(spark, source, name).createOrReplaceTempView(name)


def _get_declared_schema(name: str, has_row_key: bool) -> Mapping[str, str]:
    return SALE_COLUMNS if name == SALES and not has_row_key else SCHEMAS[name]


def _validate_files(
    spark: SparkSession, name: str, path: str, uris: Sequence[str]
) -> Mapping[str, str]:
    """Validate the schemas of the Parquet files and return the declared columns they contain."""

    def read_schema(uri: str) -> dict[str, str]:
        # Setting basePath includes the partition columns in the schema.
        return dict(spark.read.options(**read_options).parquet(unquote(uri)).dtypes)

    read_options = {} if files.is_file(spark, path) else {"basePath": path}
    sample_uris = one_file_per_schema(spark, uris)
    schemas = run_in_parallel(spark, [partial(read_schema, uri) for uri in sample_uris])
    declared = _get_declared_schema(
        name, not schemas or any(ROW_KEY in actual for actual in schemas)
    )
    for uri, actual in zip(sample_uris, schemas):
        _validate_schema(f"{name} in {uri}", actual, declared)
    return declared


def _validate_schema(
    table: str, actual: Mapping[str, str], declared: Mapping[str, str]
) -> None:
    errors = [
        (
            f"column {col} is {actual[col]}, not {dtype}"
            if col in actual
            else f"column {col} is absent"
        )
        for col, dtype in declared.items()
        # The session may be configured to read all Parquet timestamps as time zone aware.
        if actual.get(col) not in (dtype, dtype.removesuffix("_ntz"))
    ]
    if errors:
        raise SchemaError(
            f"{table} does not match its declared schema: {'; '.join(errors)}"
        )
