"""Helpers for selecting columns by type and quoting column names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

# Name substrings that exclude a numeric column from the default charts: identifiers, and the
# volume, which is charted by product family instead.
CHART_EXCLUDED_NAME_PARTS = ("id", "codigo", "sku", "liq_um")
MAX_CHARTED_COLUMNS = 50

_TYPE_FAMILIES = {
    "integer": (IntegralType,),
    "fractional": (FractionalType,),
    "text": (StringType, VarcharType, CharType),
    "temporal": (DateType, TimestampType, TimestampNTZType),
    "boolean": (BooleanType,),
}
NUMERIC_FAMILIES = ("integer", "fractional")


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier. It may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column ``name``, treating any dots as part of the name."""
    return F.col(quoted(name))


def to_ddl(dtypes: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to type names."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in dtypes.items())


def type_family(data_type: DataType) -> str:
    """Return ``integer``, ``fractional``, ``text``, ``temporal``, ``boolean`` or ``other``."""
    matches = (
        family
        for family, types in _TYPE_FAMILIES.items()
        if isinstance(data_type, types)
    )
    return next(matches, "other")


def type_kind(data_type: DataType) -> str:
    """Return the :func:`type_family`, mapping integer and fractional types to ``numeric``."""
    family = type_family(data_type)
    return "numeric" if family in NUMERIC_FAMILIES else family


def get_columns_by_family(df: DataFrame, *families: str) -> list[str]:
    """Return the names of the columns whose type is in one of ``families``, in schema order."""
    return [
        field.name for field in df.schema if type_family(field.dataType) in families
    ]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return integer, floating-point and decimal column names, including ids but not booleans."""
    return get_columns_by_family(df, *NUMERIC_FAMILIES)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return get_columns_by_family(df, "text")


def charted_columns(
    df: DataFrame, extra: Sequence[str] = (), max_columns: int = MAX_CHARTED_COLUMNS
) -> list[str]:
    """Return the numeric columns to use for histograms, density plots and box plots.

    Takes the first ``max_columns`` numeric columns, excludes those whose name contains one of
    :data:`CHART_EXCLUDED_NAME_PARTS`, and adds any numeric column in ``extra``. Matching is by
    substring, so ``densidad_hab`` is treated as an id unless it is listed in ``extra``.
    """
    numeric_cols = numeric_columns(df)
    default_cols = {
        name
        for name in numeric_cols[:max_columns]
        if not any(part in name.lower() for part in CHART_EXCLUDED_NAME_PARTS)
    }
    return [name for name in numeric_cols if name in default_cols or name in extra]
