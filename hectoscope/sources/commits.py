"""Atomic commits for output folders.

Each run writes to a new subfolder, then records it in the next numbered marker in ``_commits``.
Readers resolve folders through the markers, so they never see partial output, and a result stays
readable while its replacement is being written. Earlier results are not deleted.

A marker can be created only once, so if two writers start from the same version, the second commit
fails. This relies on an atomic no-overwrite rename; object stores only check for an existing file
just before renaming, which is not atomic.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hectoscope.sources import files
from hectoscope.sources.scratch import resolve_output_folder, write_parquet

logger = logging.getLogger(__name__)

_FOLDER_NAME = re.compile(r"(?P<number>\d{8})-(?P<label>\w+)-[0-9a-f]{16}")


class ConcurrentWriteError(RuntimeError):
    """Another writer has committed to the output folder since this one opened it."""


class CommitLog(Sequence[str]):
    """The sequence of committed subfolders in an output folder, oldest first."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Entries start as marker numbers and are lazily resolved to folder names on first access.
        self._names = files.list_names(spark, f"{self.root}/_commits")

    def __len__(self) -> int:
        return len(self._names)

    def __getitem__(self, version: int) -> str:
        return f"{self.root}/{self._name(version)}"

    @property
    def folders(self) -> list[str]:
        """The paths of all committed folders."""
        return list(self)

    def has(self, label: str) -> bool:
        """Return whether any commit has this label."""
        return any(self._label(version) == label for version in range(len(self)))

    def ends_with(self, label: str) -> bool:
        """Return whether the latest commit has this label."""
        return bool(self) and self._label(-1) == label

    def unfinished(self, abandoned_only: bool = False) -> list[str]:
        """Return the folders of uncommitted writes, such as those left by a killed process.

        A write is known to be abandoned once another write has committed its version number.
        """
        matches = filter(
            None, map(_FOLDER_NAME.fullmatch, files.list_names(self.spark, self.root))
        )
        names = {
            m[0] for m in matches if not abandoned_only or int(m["number"]) < len(self)
        }
        return sorted({f"{self.root}/{name}" for name in names} - set(self))

    @contextmanager
    def commit(self, label: str = "run") -> Iterator[str]:
        """Yield a new folder to write to, committing it on success and deleting it on failure."""
        if not re.fullmatch(r"\w+", label):
            raise ValueError(
                f"a label takes letters, digits and underscores only: {label!r}"
            )
        version = f"{len(self):08d}"
        folder = files.OwnedFolder(self.spark, self.root, f"{version}-{label}")
        try:
            yield folder.path
        except BaseException:
            folder.discard()
            raise
        if not folder.announce(f"{self.root}/_commits/{version}"):
            folder.discard()
            raise ConcurrentWriteError(
                f"another writer has made commit {version} of {self.root}"
            )
        self._names.append(folder.name)

    def _name(self, version: int) -> str:
        if (marker := self._names[version]).isdigit():
            self._names[version] = files.read_line(
                self.spark, f"{self.root}/_commits/{marker}"
            )
        return self._names[version]

    def _label(self, version: int) -> str:
        return _FOLDER_NAME.fullmatch(self._name(version))["label"]


def current_folder(spark: SparkSession, output: str) -> str:
    """Return the folder of the latest committed result in ``output``."""
    commit_log = CommitLog(spark, output)
    if not commit_log:
        raise FileNotFoundError(f"no finished run in {output}")
    return commit_log[-1]


@contextmanager
def new_result(spark: SparkSession, output: str | None, job: str) -> Iterator[str]:
    """Yield a folder to write to, which becomes the current result of ``output`` on success."""
    commit_log = CommitLog(spark, resolve_output_folder(spark, output, job))
    if output and (uncommitted := commit_log.unfinished()):
        logger.warning(
            "%s ignores what unfinished runs have written: %s", job, uncommitted
        )
    with commit_log.commit() as folder:
        yield folder
    logger.info("%s saved its result in %s", job, folder)


def publish(df: DataFrame, output: str | None, job: str) -> DataFrame:
    """Commit ``df`` as the current result of ``output`` and return it read back from storage."""
    with new_result(df.sparkSession, output, job) as folder:
        return write_parquet(df, folder)
