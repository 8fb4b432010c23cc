"""Detect the distinct schemas among a Parquet table's files from their footers."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_FILES_PER_TASK = 256


def one_file_per_schema(spark: SparkSession, uris: Sequence[str]) -> list[str]:
    """Return one file URI per distinct schema, reading only the footers on the executors.

    A file that PyArrow cannot open (for example, when only Spark has credentials for the store) is
    treated as having a unique schema, so it is always included in the result.
    """
    if len(uris) <= 1:
        return list(uris)

    def read_schema_signature(uri: str) -> str:
        try:
            return repr([(field.name, field.type) for field in pq.read_schema(uri)])
        except (OSError, pa.ArrowException):
            return uri

    def read_schema_signatures(batch: pa.Array) -> pa.Array:
        return pa.array(map(read_schema_signature, batch.to_pylist()), pa.string())

    uris_df = spark.createDataFrame(pa.table({"uri": uris}))
    uris_df = uris_df.repartition(math.ceil(len(uris) / _FILES_PER_TASK), "uri")
    uris_by_schema = uris_df.groupBy(
        F.arrow_udf(read_schema_signatures, "string")("uri")
    )
    return sorted(uri for _, uri in uris_by_schema.agg(F.min("uri")).collect())
