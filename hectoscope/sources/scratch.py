"""Materialize intermediate tables in the cluster's shared storage."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from hectoscope.sources.files import OwnedFolder

_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, OwnedFolder] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The library's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="hectoscope-"))
            checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/hectoscope"


def resolve_output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return ``output`` if provided, otherwise a unique path for this run of ``job``."""
    return output or OwnedFolder(spark, f"{get_shared_folder(spark)}/output", job).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    DataFrames that depend on them become invalid, so save or collect results inside the block.
    """
    folder = OwnedFolder(spark, f"{get_shared_folder(spark)}/scratch", "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def cleans_up(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in a :func:`scratch_scope`. Its result must depend only on saved output."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame backed by it.

    Unlike a cache, the table survives executor loss, truncates the lineage, and has a known size.
    Outside a :func:`scratch_scope`, it is retained until the application exits.
    """
    return write_parquet(df, scratch_folder(df.sparkSession), **options)


def scratch_folder(spark: SparkSession) -> str:
    """Return an unused path with the same lifetime as a scratch table."""
    return (
        f"{_scope.get() or _get_application_scratch_folder(spark)}/{uuid.uuid4().hex}"
    )


def _get_application_scratch_folder(spark: SparkSession) -> str:
    parent = f"{get_shared_folder(spark)}/scratch"
    with _lock:
        if parent not in _application_folders:
            _application_folders[parent] = OwnedFolder(spark, parent, "application")
            _application_folders[parent].discard_at_exit()
        return _application_folders[parent].path


def write_parquet(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` to ``path``, which must not exist yet, and return a DataFrame backed by it."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
