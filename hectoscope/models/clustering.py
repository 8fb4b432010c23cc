"""K-means on standardised columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.columns import quoted
from hectoscope.functions.frames import literal_frame

MAX_ITERATIONS = 100

# Convergence threshold on centroid movement, in standard deviations.
TOLERANCE = 5e-3


@dataclass(frozen=True)
class Clustering:
    """Cluster centroids in standardised units, ``(column - mean) / scale``."""

    columns: Sequence[str]
    means: Sequence[float]
    scales: Sequence[float]
    centres: Sequence[Sequence[float]] = ()

    def coordinates(self) -> list[str]:
        """Return the SQL expressions that standardise each feature column."""
        return [
            f"({quoted(name)} - {mean!r}D) / {scale!r}D"
            for name, mean, scale in zip(self.columns, self.means, self.scales)
        ]

    def nearest(self) -> Column:
        """Return the zero-based index of each row's nearest centroid."""
        squared_distances = (
            " + ".join(
                f"pow({x} - {c!r}D, 2)" for x, c in zip(self.coordinates(), centroid)
            )
            for centroid in self.centres
        )
        candidates = ", ".join(
            f"struct({d} AS d, {i} AS i)" for i, d in enumerate(squared_distances)
        )
        return F.expr(f"array_min(array({candidates})).i" if self.centres else "0")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the scaling and centroids, one row per feature, for :meth:`from_frame`."""
        rows = [
            (
                name,
                self.means[i],
                self.scales[i],
                [centroid[i] for centroid in self.centres],
            )
            for i, name in enumerate(self.columns)
        ]
        return literal_frame(
            spark,
            rows,
            col="string",
            mean="double",
            scale="double",
            centres="array<double>",
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> Clustering:
        """Load a clustering from a DataFrame produced by :meth:`to_frame`."""
        columns, means, scales, centroids_by_column = zip(*df.collect())
        return cls(columns, means, scales, list(zip(*centroids_by_column)))


def fit_clusters(
    df: DataFrame, feature_cols: Sequence[str], k: int, seed: int = 0
) -> Clustering:
    """Fit k-means on standardised features, which must be finite. Constant columns have no effect.

    ``df`` is read several times, so pass a materialized DataFrame.
    """
    quoted_cols = list(map(quoted, feature_cols))
    n_rows, means, scales = df.select(
        F.count("*"),
        F.array(*(F.expr(f"nvl(avg({x}), 0D)") for x in quoted_cols)),
        F.array(
            *(
                F.expr(f"if(min({x}) < max({x}), stddev_pop({x}), 1D)")
                for x in quoted_cols
            )
        ),
    ).first()
    scaler = Clustering(feature_cols, means, scales)
    if n_rows == 0:
        return scaler
    features = array_to_vector(F.array(*map(F.expr, scaler.coordinates())))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(k=k, maxIter=MAX_ITERATIONS, tol=TOLERANCE, seed=seed, solver="row")
    model = kmeans.fit(df.select(features.alias("features")))
    return Clustering(
        feature_cols, means, scales, sorted(c.tolist() for c in model.clusterCenters())
    )
