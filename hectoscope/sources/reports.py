"""Read and write reports as Parquet, CSV or JSON tables at ``<report>/<dataset>/<section>``."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hectoscope.functions.columns import column, text_columns
from hectoscope.functions.frames import literal_frame, union_all
from hectoscope.session import run_in_parallel
from hectoscope.sources import files
from hectoscope.sources.commits import new_result

# Options for a lossless round trip: nulls versus empty strings, surrounding whitespace, quotes and
# line breaks are preserved. CSV encodes null as \N, so a literal \N gets an extra backslash.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}

# A section name and a function that builds its DataFrame, which must have a ``dataset`` column. A
# name may appear several times in a report, provided each entry covers different datasets.
Section = tuple[str, Callable[[], DataFrame]]


class _WrittenSections(NamedTuple):
    section: str
    schema: StructType
    locations: dict[str, str]


class Report:
    """A report being written to a new folder."""

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        if file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"format must be one of {list(FORMAT_OPTIONS)}, not {file_format!r}"
            )
        self.spark = spark
        self.folder = folder
        self.file_format = file_format
        self._written: list[_WrittenSections] = []

    def write(self, section: str, df: DataFrame) -> None:
        """Write a section for all its datasets in one Spark job. Empty input creates no folder."""
        staging = files.OwnedFolder(self.spark, self.folder, f"_{section}")
        escaped_df = self._respelled(df, r"\\$0")
        writer = escaped_df.withColumn("_folder", F.col("dataset")).write.partitionBy(
            "_folder"
        )
        writer.options(**FORMAT_OPTIONS[self.file_format]).save(
            staging.path, self.file_format
        )
        locations = {}
        for child in files.list_names(self.spark, staging.path):
            if child.startswith("_folder="):
                dir_name = child.removeprefix("_folder=")
                locations[unquote(dir_name)] = location = (
                    f"{self.folder}/{dir_name}/{section}"
                )
                staging.hand_over(child, location)
        staging.discard()
        self._written.append(_WrittenSections(section, df.schema, locations))

    def write_all(self, sections: Iterable[Section]) -> None:
        """Build and write the sections in parallel."""

        def build_and_write(section: str, build: Callable[[], DataFrame]) -> None:
            self.write(section, build())

        run_in_parallel(
            self.spark, [partial(build_and_write, *section) for section in sections]
        )

    def read(self, section: str) -> DataFrame:
        """Read a section for all datasets, using the schema it was written with."""
        return union_all(
            self._load(entry) for entry in self._written if entry.section == section
        )

    def contents(self) -> DataFrame:
        """Return ``location`` and ``n_rows`` per dataset and section, counted from the output."""
        sections_df = union_all(
            self._load(entry).select("dataset", F.lit(entry.section).alias("section"))
            for entry in self._written
        )
        location_rows = [
            (dataset, entry.section, location)
            for entry in self._written
            for dataset, location in entry.locations.items()
        ]
        counts_df = sections_df.groupBy("dataset", "section").agg(
            F.count("*").alias("n_rows")
        )
        locations_df = literal_frame(
            self.spark,
            location_rows,
            dataset="string",
            section="string",
            location="string",
        )
        return counts_df.join(locations_df, ["dataset", "section"])

    def _load(self, entry: _WrittenSections) -> DataFrame:
        reader = self.spark.read.options(**FORMAT_OPTIONS[self.file_format])
        escaped_df = reader.load(
            list(entry.locations.values()), self.file_format, entry.schema
        )
        return self._respelled(escaped_df, "$1")

    def _respelled(self, df: DataFrame, replacement: str) -> DataFrame:
        """Escape or unescape literal null markers for CSV; ``$1`` strips one backslash."""
        cols = text_columns(df) if self.file_format == "csv" else []
        replaced_cols = {
            c: F.regexp_replace(column(c), r"\A\\(\\*N)\z", replacement) for c in cols
        }
        return df.withColumns(replaced_cols) if replaced_cols else df


def publish_report(
    spark: SparkSession, sections: Iterable[Section], output: str | None, job: str
) -> Report:
    """Write the sections as Parquet and commit them as the current result of ``output``."""
    with new_result(spark, output, job) as folder:
        report = Report(spark, folder)
        report.write_all(sections)
    return report
