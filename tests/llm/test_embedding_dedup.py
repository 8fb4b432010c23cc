"""Tests that the pigeonhole join finds exactly the same near-duplicate pairs as brute force."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hectoscope.llm import queries
from hectoscope.llm.embedding_dedup import choose_grid_axes, find_near_duplicate_vectors
from tests.llm.support import components, min_non_null, query, with_conflicting_columns
from tests.support import LARGE_DATA_CONF, assert_rows, assert_same_table, settings


def vector_table(rows, element_type=pa.float32()):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(element_type), "label": pa.int32()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def generate_near_duplicate_vectors(dims, threshold):
    """Generate chains with similarities straddling the threshold, a dense cluster and duplicates."""
    rng, vectors = np.random.default_rng(dims), []
    for chain in range(60):
        x = rng.normal(size=dims)
        for _ in range(5):
            x /= np.linalg.norm(x)
            vectors.append((x * rng.uniform(0.01, 100), chain % 2))
            orthogonal = rng.normal(size=dims)
            cosine = threshold + rng.uniform(-1e-5, 3e-5)
            orthogonal -= (orthogonal @ x) * x
            x = cosine * x + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
                orthogonal
            )
    vectors += [(x + rng.normal(size=dims) * 0.02, 0) for _ in range(150)] + [
        vectors[0]
    ] * 20
    ids = rng.permutation(len(vectors)).tolist()
    return [
        (i, x.astype(np.float32).tolist(), label) for i, (x, label) in zip(ids, vectors)
    ]


def brute_force_dedup(rows, threshold):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    component_ids = [
        min_non_null(ids[list(group)])
        for group in components(len(ids), zip(*np.nonzero(adjacency)))
    ]
    results = zip(
        ids.tolist(), (adjacency.sum(axis=1) - 1).tolist(), map(int, component_ids)
    )
    return [
        (i, degree, component_id, i == component_id)
        for i, degree, component_id in results
    ]


@pytest.mark.parametrize(
    ("dims", "threshold", "options"),
    [
        (64, 0.93, {}),
        (64, 0.93, {"cell_rows": 90}),
        (64, 0.93, {"cell_rows": 90, "grid_axes": 2}),
        (7, 0.97, {"block_dims": 4, "cell_rows": 30}),
        (7, 0.97, {"block_dims": 4, "cell_rows": 30, "grid_axes": 3}),
    ],
    ids=[
        "one cell",
        "tiles",
        "grid and tiles",
        "uneven blocks",
        "uneven blocks on a grid",
    ],
)
def test_edges_and_components_match_brute_force(spark, dims, threshold, options):
    rows = generate_near_duplicate_vectors(dims, threshold)
    actual = find_near_duplicate_vectors(
        spark.createDataFrame(vector_table(rows)), threshold, **options
    )
    assert_rows(actual, brute_force_dedup(rows, threshold))


@pytest.mark.parametrize(
    ("n_vectors", "threshold", "axes"),
    [(5000, 0.999, 0), (10**7, 0.93, 0), (10**7, 0.999, 3)],
)
def test_uses_grid_only_for_large_inputs_with_high_threshold(
    spark, n_vectors, threshold, axes
):
    actual_axes = choose_grid_axes(
        F.lit(n_vectors), F.lit(64), threshold, block_dims=8, cell_rows=8192
    )
    assert_rows(spark.range(1).select(actual_axes), [(axes,)])


def test_invalid_vectors_match_nothing_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    unmatched = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    unmatched += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    matched = [(31, [1e-300, 0.0], 1), (30, [1e300, 1e299], 1), (None, [1.0, -0.0], 1)]
    rows = [*unmatched, *matched, *[(40, [0.0, 1.0], 1)] * 2, (None, [-1.0, 0.0], 1)]
    vectors = with_conflicting_columns(
        spark.createDataFrame(vector_table(rows, pa.float64()))
    )
    expected = [(i, 0, i, True) for i, *_ in unmatched] + [(40, 1, 40, True)] * 2
    expected += [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (None, 2, 30, False),
        (None, 0, None, False),
    ]
    with settings(spark, LARGE_DATA_CONF):
        assert_rows(find_near_duplicate_vectors(vectors), expected)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *generate_near_duplicate_vectors(16, 0.93),
            (-1, None, 0),
            (-2, [nan] * 16, 0),
        ],
    ],
)
def test_query_matches_reference_sql(spark, tmp_path, rows):
    pq.write_table(vector_table(rows), tmp_path / "embeddings.parquet")
    expected = query(queries.EMBEDDING_GROUPS_SQL, embeddings=vector_table(rows))
    assert_same_table(queries.embedding_groups(spark, str(tmp_path)), expected)
