"""Audit, description and profile of any tables, sharing the passes over their rows."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial, wraps
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hectoscope.functions.columns import (
    MAX_CHARTED_COLUMNS,
    NUMERIC_FAMILIES,
    charted_columns,
    get_columns_by_family,
    numeric_columns,
    text_columns,
)
from hectoscope.functions.frames import (
    Datasets,
    literal_frame,
    select_columns,
    get_spark_session,
    union_with_label,
    union_all,
)
from hectoscope.functions.numeric import pack_null_flags
from hectoscope.operators import (
    contingency,
    density,
    missing,
    outliers,
    quality,
    rows,
    text,
)
from hectoscope.operators.alerts import alerts
from hectoscope.operators.blocks import Blocks
from hectoscope.operators.contingency import get_categorical_columns
from hectoscope.operators.correlation import block_correlations, linear_correlations
from hectoscope.operators.frequencies import (
    COLUMN_KEY,
    column_totals,
    numeric_values,
    top_values,
    value_counts,
)
from hectoscope.operators.pairs import ColumnPairs, Pair, numeric_pairs
from hectoscope.operators.summary import (
    QUARTILES,
    median_absolute_deviations,
    summarize,
)
from hectoscope.operators.temporal import describe_times
from hectoscope.session import run_in_parallel
from hectoscope.sources.reports import Section
from hectoscope.sources.scratch import materialize, scratch_folder

MAX_OUTLIERS = 200
QUANTILES = {"p5": 0.05, **QUARTILES, "p95": 0.95}


class Charts(NamedTuple):
    """What is charted: the measures among the first ``max_vars`` numeric columns, and ``extra``."""

    bins: int = density.BINS
    max_vars: int = MAX_CHARTED_COLUMNS
    extra: Sequence[str] = ()


def _shared(method):
    """Compute a pass once per profiler and arguments, even when several threads ask for it."""

    @wraps(method)
    def once(self, *args):
        key = (method.__name__, *args)
        with self._guard:
            lock = self._locks[key]
        with lock:
            if key not in self._results:
                self._results[key] = method(self, *args)
            return self._results[key]

    return once


class Profiler:
    """Describes named datasets from their schemas alone. Every row counts; nothing is sampled.

    The costly passes, above all the value counts, are stored when first needed and then serve
    every table that is asked for. ``row_key`` is a column that names rows and is not data; in the
    datasets that have it, it only labels and orders them. Correlations and interactions cover every
    two numeric columns, unless ``pairs`` names the ones that are wanted of a dataset.
    """

    def __init__(
        self,
        datasets: Datasets,
        row_key: str | None = None,
        pairs: Mapping[str, Sequence[Pair]] | None = None,
    ):
        self.spark = get_spark_session(datasets)
        self.datasets = {
            name: df.drop(row_key) if row_key else df for name, df in datasets.items()
        }
        self._keyed = dict(datasets)
        self._row_key = row_key
        self._pairs = pairs or {}
        self._in_full = False
        self._guard = threading.Lock()
        self._locks = defaultdict(threading.Lock)
        self._results = {}

    def only_numeric(self) -> Profiler:
        """A profiler that reads just the numeric columns, and labels rows as this one does."""
        narrow = Profiler(self._keyed, self._row_key, self._pairs)
        narrow.datasets = (
            select_columns(self.datasets, numeric_columns) or self.datasets
        )
        return narrow

    def dictionary(self) -> DataFrame:
        """Type, distinct values and percentage missing of every column."""
        return quality.dictionary(self._totals())

    def most_missing(self) -> DataFrame:
        """Each dataset's ten most-missing columns."""
        return quality.most_missing(self._totals())

    def description(self) -> DataFrame:
        """Count, moments, extremes and quartiles of every numeric column."""
        figures = ["count", "mean", "std", "min", *QUARTILES, "max", "skew", "kurtosis"]
        return self._summary().select(*COLUMN_KEY, *figures)

    def column_review(self) -> DataFrame:
        """Filled counts of every column, beside the description of the numeric ones."""
        fills = self._totals().selectExpr(
            *COLUMN_KEY,
            "position",
            "dtype",
            "n_rows",
            "non_null",
            "try_divide(n_rows - non_null, n_rows) AS null_fraction",
        )
        described = self.description().drop("count", "skew", "kurtosis")
        return fills.join(described, list(COLUMN_KEY), "left")

    def outliers(self) -> DataFrame:
        """Interquartile outliers of every numeric column, those with the largest share first."""
        summary = outliers.outlier_summary(self._values(), self._summary(), COLUMN_KEY)
        return summary.orderBy("dataset", F.desc("pct_outliers"), "col")

    def outlier_rows(self, budget: int = MAX_OUTLIERS) -> DataFrame:
        """The first outliers of every numeric column, about ``budget`` per dataset.

        Rows are labelled and ordered by the row key, or by their first column if there is none.
        """
        fences = {name: {} for name in self.datasets}
        # The summary has one row per column.
        for row in outliers.with_fences(self._summary()).collect():
            fences[row.dataset][row.col] = (row.lower, row.upper)

        def sample(name: str, df: DataFrame) -> DataFrame:
            per_column = max(1, budget // max(1, len(fences[name])))
            label = self._key_of(name) or df.columns[0]
            return outliers.first_outliers(df, label, fences[name], per_column)

        return union_with_label(
            {name: sample(name, self._keyed[name]) for name in self.datasets}
        )

    def histograms(self, charts: Charts = Charts()) -> DataFrame:
        """Histograms of the charted columns."""
        return density.histogram(self._charted_values(charts), COLUMN_KEY, charts.bins)

    def densities(self, charts: Charts = Charts()) -> DataFrame:
        """Density curves of the charted columns, also ``scaled`` to lie over their histograms."""
        summary = self._charted(self._summary(), charts)
        curves = density.kernel_density(
            self._charted_values(charts), summary, COLUMN_KEY
        )
        return density.histogram_overlay(curves, COLUMN_KEY, charts.bins)

    def boxes(self, charts: Charts = Charts()) -> DataFrame:
        """Box-plot figures of the charted columns."""
        summary = self._charted(self._summary(), charts)
        return outliers.box_plot_stats(
            self._charted_values(charts), summary, COLUMN_KEY
        )

    def overview(self, fills: DataFrame | None = None) -> DataFrame:
        """Shape, kinds of columns, missing cells and repeated rows of each dataset.

        ``fills`` has each column's ``n_rows`` and ``non_null``, if they are at hand.
        """
        kinds = [
            (name, len(df.columns), len(numeric_columns(df)), len(text_columns(df)))
            for name, df in self.datasets.items()
        ]
        counts = dict.fromkeys(["n_columns", "n_numeric", "n_text"], "bigint")
        shapes = literal_frame(self.spark, kinds, dataset="string", **counts)
        fills = quality.non_null_counts(self.datasets) if fills is None else fills
        cells = fills.groupBy("dataset").agg(
            F.max("n_rows").alias("n_rows"),
            F.expr("sum(n_rows - non_null) AS missing_cells"),
            F.expr(
                "try_divide(sum(n_rows - non_null), sum(n_rows)) AS missing_fraction"
            ),
        )
        described = cells.join(shapes, "dataset").join(self._duplicates(), "dataset")
        return described.select(
            "dataset", "n_rows", *counts, *cells.columns[2:], "duplicate_rows"
        )

    def numeric(self) -> DataFrame:
        """Extended statistics of every numeric column."""
        deviations = median_absolute_deviations(
            self._values(), self._summary(), COLUMN_KEY
        )
        figures = self._summary().join(deviations, list(COLUMN_KEY))
        return figures.selectExpr(
            *COLUMN_KEY,
            *["count AS n", "n_missing", "n_infinite", "n_zeros", "n_negative"],
            *["total", "mean", "variance", "try_divide(std, mean) AS cv"],
            *["max - min AS value_range", "p5", "median", "p95", "mad"],
        )

    def frequencies(self) -> DataFrame:
        """The most common values of every column, and the extreme ones of numeric columns."""
        return top_values(self._counts(), self._totals())

    def times(self) -> DataFrame:
        """Counts, extremes, quartiles and mean of every date and timestamp column."""
        return describe_times(self._counts())

    def text_lengths(self) -> DataFrame:
        """Lengths of the values in every text column."""
        return text.text_lengths(self._counts())

    def text_tokens(self) -> DataFrame:
        """The most common words and characters of every text column."""
        return text.top_tokens(self._counts())

    def missing_patterns(self) -> DataFrame:
        """The combinations of columns that are missing together."""
        return missing.missing_patterns(self._patterns())

    def missing_correlations(self) -> DataFrame:
        """How the absence of one column goes with that of another."""
        return missing.missing_correlations(self._patterns())

    @_shared
    def correlations(self, dataset: str) -> DataFrame:
        """Linear and rank correlations of one dataset's numeric columns."""
        return materialize(block_correlations(self._blocks(dataset)))

    def associations(self, dataset: str) -> DataFrame:
        """Cramer's V of one dataset's categorical columns with each of its other columns."""
        columns = [row for row in self._column_facts() if row.dataset == dataset]
        levels = {row.col: row.nunique for row in columns if row.family == "text"}
        ranges = {
            row.col: (row.min, row.max)
            for row in columns
            if row.family in NUMERIC_FAMILIES
        }
        df = self.datasets[dataset]
        blocks = self._blocks(dataset) if self._in_full else None
        return contingency.associations(
            df, get_categorical_columns(levels), ranges, blocks=blocks
        )

    def interactions(self, dataset: str) -> DataFrame:
        """Counts on a grid for the pairs of one dataset's numeric columns."""
        return contingency.block_interactions(self._blocks(dataset))

    def notable_rows(self, dataset: str) -> DataFrame:
        """One dataset's first, last and most repeated rows."""
        key = self._key_of(dataset)
        return rows.notable_rows(self._keyed[dataset], self._repeated(dataset), key)

    def alerts(self, correlate: Callable[[str], DataFrame] | None = None) -> DataFrame:
        """Suspicious columns. ``correlate`` gives a dataset's correlations if they are at hand."""
        correlate = correlate or (lambda name: linear_correlations(self.datasets[name]))
        passes = [
            self._totals,
            self._summary,
            partial(self._each, correlate),
            self._duplicates,
        ]
        return alerts(*run_in_parallel(self.spark, passes))

    def review_sections(self) -> list[Section]:
        """The sections of a general review."""
        return [("schema", self.dictionary), ("nulos", self.most_missing)]

    def description_sections(self) -> list[Section]:
        """The tables of a univariate analysis."""
        return [
            ("desc", self.description),
            ("outliers", self.outliers),
            ("out_rows", self.outlier_rows),
        ]

    def chart_sections(self, charts: Charts = Charts()) -> list[Section]:
        """The figures behind the charts of a univariate analysis."""
        builds = {
            "histogram": self.histograms,
            "kde": self.densities,
            "box": self.boxes,
        }
        return [(section, partial(build, charts)) for section, build in builds.items()]

    def profile_sections(self) -> list[Section]:
        """The sections of a full profile, the slowest first.

        They store every dataset in blocks, so from here on the other passes read those too.
        """
        self._in_full = True
        widest_first = sorted(
            self.datasets, key=lambda name: -len(self.datasets[name].columns)
        )
        has_times = any(
            get_columns_by_family(df, "temporal") for df in self.datasets.values()
        )

        def separately(
            section: str, build: Callable[[str], DataFrame]
        ) -> list[Section]:
            return [
                (section, partial(self._each, build, [name])) for name in widest_first
            ]

        return [
            ("correlations", partial(self._each, self.correlations, widest_first)),
            ("numeric", self.numeric),
            ("overview", lambda: self.overview(self._totals())),
            ("interactions", partial(self._each, self.interactions)),
            ("missing_patterns", self.missing_patterns),
            ("associations", partial(self._each, self.associations)),
            ("frequencies", self.frequencies),
            ("text_lengths", self.text_lengths),
            ("text_tokens", self.text_tokens),
            ("missing_correlations", self.missing_correlations),
            *([("temporal", self.times)] if has_times else []),
            *separately("rows", self.notable_rows),
            ("alerts", partial(self.alerts, self.correlations)),
        ]

    def _key_of(self, dataset: str) -> str | None:
        return self._row_key if self._row_key in self._keyed[dataset].columns else None

    def _each(
        self, build: Callable[[str], DataFrame], names: Sequence[str] = ()
    ) -> DataFrame:
        names = list(names or self.datasets)
        results = run_in_parallel(self.spark, [partial(build, name) for name in names])
        return union_with_label(dict(zip(names, results)))

    def _charted(self, table: DataFrame, charts: Charts) -> DataFrame:
        chosen = [
            (name, col)
            for name, df in self.datasets.items()
            for col in charted_columns(df, charts.extra, charts.max_vars)
        ]
        wanted = literal_frame(self.spark, chosen, dataset="string", col="string")
        return table.join(wanted, list(COLUMN_KEY), "left_semi")

    def _charted_values(self, charts: Charts) -> DataFrame:
        return self._charted(self._values(), charts)

    def _values(self) -> DataFrame:
        return numeric_values(self._counts())

    def _repeated(self, dataset: str) -> DataFrame:
        return rows.filter_duplicate_rows(self._census(dataset))

    def _duplicates(self) -> DataFrame:
        surplus = "coalesce(sum(n - 1), 0) AS duplicate_rows"
        return self._each(lambda name: self._repeated(name).selectExpr(surplus))

    @_shared
    def _counts(self) -> DataFrame:
        names = list(self.datasets) if self._in_full else []
        stored = run_in_parallel(
            self.spark, [partial(self._blocks, name) for name in names]
        )
        counts = value_counts(self.datasets, dict(zip(names, stored)))
        # Sections on text, numbers or times each read only the folders of their own columns.
        folder = scratch_folder(self.spark)
        counts.write.parquet(folder, partitionBy="family")
        return self.spark.read.schema(counts.schema).parquet(folder)

    @_shared
    def _totals(self) -> DataFrame:
        return materialize(column_totals(self._counts()))

    @_shared
    def _summary(self) -> DataFrame:
        return materialize(summarize(self._values(), COLUMN_KEY, QUANTILES))

    @_shared
    def _column_facts(self) -> list[Row]:
        return sorted(self._totals().collect(), key=lambda row: row.position)

    def _blocks(self, dataset: str) -> Blocks:
        return self._stored_blocks(dataset, self._in_full)

    @_shared
    def _stored_blocks(self, dataset: str, in_full: bool) -> Blocks:
        df = self.datasets[dataset]
        extra = [*numeric_columns(df), *text_columns(df)] if in_full else []
        return Blocks.store(
            df, ColumnPairs(self._pairs.get(dataset, numeric_pairs(df))), extra
        )

    @_shared
    def _patterns(self) -> DataFrame:
        def patterns(dataset: str) -> DataFrame:
            names = sorted(self.datasets[dataset].columns)
            named = self._census(dataset).withColumn("dataset", F.lit(dataset))
            groups = named.groupBy("dataset", *pack_null_flags(names))
            return missing.unpack_null_patterns(
                groups.agg(F.sum("n").alias("n_rows")), names
            )

        each = run_in_parallel(
            self.spark, [partial(patterns, name) for name in self.datasets]
        )
        return materialize(union_all(each))

    @_shared
    def _census(self, dataset: str) -> DataFrame:
        return materialize(
            rows.count_row_patterns(self._keyed[dataset], self._key_of(dataset))
        )
