"""Read tables and catalog metadata from a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from hectoscope.settings import PREFIX

CONFIG_PREFIX = PREFIX + "jdbc."

# Without a fetch size, PostgreSQL sends a task its entire result set at once.
FETCH_ROWS = 10_000

# JDBC type names grouped by kind. PostgreSQL reports booleans as BIT.
_JDBC_TYPES_BY_KIND = {
    "text": "CHAR VARCHAR LONGVARCHAR CLOB NCHAR NVARCHAR LONGNVARCHAR NCLOB".split(),
    "numeric": "TINYINT SMALLINT INTEGER BIGINT REAL FLOAT DOUBLE NUMERIC DECIMAL".split(),
    "temporal": "DATE TIME TIMESTAMP TIME_WITH_TIMEZONE TIMESTAMP_WITH_TIMEZONE".split(),
    "boolean": "BOOLEAN BIT".split(),
}
_TABLE_IDENTIFIER_FIELDS = ("TABLE_SCHEM", "TABLE_NAME")


class DatabaseColumn(NamedTuple):
    """Column metadata: lowercase name, quoted SQL identifier and type kind."""

    name: str
    identifier: str
    kind: str


class DatabaseTable(NamedTuple):
    """Table metadata: quoted, schema-qualified SQL identifier and columns in table order."""

    identifier: str
    columns: Sequence[DatabaseColumn]


@dataclass(frozen=True)
class Database:
    """A JDBC source for the staging tables.

    ``options`` (``user``, ``password``, etc.) are passed through to Spark's JDBC source. They are
    excluded from the ``repr`` to keep credentials out of logs. ``connections`` is the number of
    partitions used to read a large table, which also caps the connections opened for it.
    """

    url: str = field(repr=False)
    schema: str = "stg"
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_config(cls, spark: SparkSession) -> Database:
        """The database that the session's ``spark.hectoscope.jdbc.*`` settings describe."""
        options = {
            key.removeprefix(CONFIG_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(CONFIG_PREFIX)
        }
        if "url" not in options:
            raise ValueError(
                f"set {CONFIG_PREFIX}url to the JDBC address of the database"
            )
        url = options.pop("url")
        schema = options.pop("schema", cls.schema)
        connections = int(options.pop("connections", cls.connections))
        return cls(url, schema, connections, options)

    def query(self, spark: SparkSession, statement: str) -> DataFrame:
        """Read the result of a query in the database's SQL dialect over a single connection."""
        return self._reader(spark).option("query", statement).load()

    def table(
        self, spark: SparkSession, name: str, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table, range-partitioned on the first of the integer columns ``split_by`` it has.

        The outer ranges are unbounded and the first includes nulls, so each row is read exactly
        once. Filters and projections on the result are pushed down to the database.
        """
        table = self.describe(spark, name)
        reader = self._reader(spark).option("dbtable", table.identifier)
        partition_col = next(
            (c for name in split_by for c in table.columns if c.name == name), None
        )
        if partition_col is not None and self.connections > 1:
            bounds = f"MIN({partition_col.identifier}) AS lo, MAX({partition_col.identifier}) AS hi"
            lower, upper = self.query(
                spark, f"SELECT {bounds} FROM {table.identifier}"
            ).first()
            if lower is not None:
                reader = reader.options(
                    partitionColumn=partition_col.name,
                    lowerBound=int(lower),
                    upperBound=int(upper),
                    numPartitions=self.connections,
                )
        return reader.load()

    def counts(
        self,
        spark: SparkSession,
        table: DatabaseTable,
        columns: Sequence[DatabaseColumn] = (),
    ) -> list[int]:
        """Return the row count followed by each column's null count, computed in the database."""
        null_exprs = (
            f"CASE WHEN {column.identifier} IS NULL THEN 1 END" for column in columns
        )
        counts = ", ".join(
            f"COUNT({expr}) AS n{i}" for i, expr in enumerate(["*", *null_exprs])
        )
        return list(
            map(
                int,
                self.query(spark, f"SELECT {counts} FROM {table.identifier}").first(),
            )
        )

    def describe(self, spark: SparkSession, name: str) -> DatabaseTable:
        """Return one table's metadata from :meth:`tables`, or raise ``LookupError`` if missing."""
        table = self.tables(spark, only=name).get(name.lower())
        if table is None:
            raise LookupError(
                f"the database has no table {name} in its schema {self.schema}"
            )
        return table

    def tables(
        self, spark: SparkSession, only: str | None = None
    ) -> dict[str, DatabaseTable]:
        """Return catalog metadata for the schema's tables and views, keyed by lowercase name.

        ``only`` restricts the result to one table. Tables are listed regardless of read
        permissions. Raises ``LookupError`` if the schema does not exist.
        """
        kinds = _kinds_by_code(spark)
        with self._connection(spark) as connection:
            metadata = connection.getMetaData()
            quote = metadata.getIdentifierQuoteString().strip()
            schema = (
                self._stored_schema(metadata) if self.schema else connection.getSchema()
            )

            def quote_identifier(*parts: str | None) -> str:
                return ".".join(
                    quote + x.replace(quote, 2 * quote) + quote for x in parts if x
                )

            # JDBC metadata calls treat names as LIKE patterns, so filter for exact matches.
            def get_columns(table: str) -> list[DatabaseColumn]:
                result_set = metadata.getColumns(
                    connection.getCatalog(), schema, table, "%"
                )
                return [
                    DatabaseColumn(
                        name.lower(), quote_identifier(name), kinds.get(code, "other")
                    )
                    for *table_id, name, code in _rows(
                        result_set,
                        *_TABLE_IDENTIFIER_FIELDS,
                        "COLUMN_NAME",
                        "DATA_TYPE",
                    )
                    if table_id == [schema, table]
                ]

            result_set = metadata.getTables(connection.getCatalog(), schema, "%", None)
            names = [
                name
                for table_schema, name, table_type in _rows(
                    result_set, *_TABLE_IDENTIFIER_FIELDS, "TABLE_TYPE"
                )
                if table_schema == schema
                and table_type
                and table_type.endswith(("TABLE", "VIEW"))
                if only is None or name.lower() == only.lower()
            ]
            tables = {
                x.lower(): DatabaseTable(quote_identifier(schema, x), get_columns(x))
                for x in names
            }
        if len(tables) < len(names):
            raise LookupError(
                f"some tables differ only in the case of their names: {names}"
            )
        return tables

    def _stored_schema(self, metadata) -> str:
        schema_names = [name for (name,) in _rows(metadata.getSchemas(), "TABLE_SCHEM")]
        for candidate in (self.schema, self.schema.lower(), self.schema.upper()):
            if candidate in schema_names:
                return candidate
        raise LookupError(f"the database has no schema {self.schema}")

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        if "driver" in self.options:
            jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(self.options["driver"])
        driver_manager = spark._jvm.java.sql.DriverManager
        with closing(driver_manager.getConnection(self.url, properties)) as connection:
            yield connection

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"fetchsize": str(FETCH_ROWS), **self.options, "url": self.url}
        return spark.read.format("jdbc").options(**options)


def _rows(result_set, *column_names: str) -> Iterator[list[str]]:
    with closing(result_set):
        while result_set.next():
            yield [result_set.getString(name) for name in column_names]


def _kinds_by_code(spark: SparkSession) -> dict[str, str]:
    sql_types = spark._jvm.java.sql.Types
    return {
        str(getattr(sql_types, name)): kind
        for kind, names in _JDBC_TYPES_BY_KIND.items()
        for name in names
    }
