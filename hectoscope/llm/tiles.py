"""Skew handling for similarity joins: split an oversized cell's comparisons across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.operators.joins import lookup_join
from hectoscope.sources.scratch import materialize


def replicate_to_tiles(
    df: DataFrame,
    cell_sizes: DataFrame,
    cell_keys: Sequence[str],
    rows_per_partition: int,
) -> DataFrame:
    """Replicate each row to its cell's tiles, adding the columns ``part`` and ``tile``.

    ``cell_sizes`` holds each cell's row ``count``, which may be an estimate. A cell larger than
    ``rows_per_partition`` is hash-partitioned by ``node``. There is one tile per partition and one
    per pair of partitions, so every pair of rows in a cell still shares a tile. Other cells get a
    single tile.
    """
    n_partitions = (
        F.ceil(F.col("count") / rows_per_partition).cast("int").alias("_parts")
    )
    skewed_cells = materialize(
        cell_sizes.filter(F.col("count") > rows_per_partition).select(
            *cell_keys, n_partitions
        )
    )
    replicated = lookup_join(df, skewed_cells, cell_keys).selectExpr(
        *df.columns,
        "int(pmod(xxhash64(node), nvl(_parts, 1))) AS part",
        "explode(sequence(0, nvl(_parts, 1) - 1)) AS _partner",
    )
    tile_sql = "shiftleft(bigint(least(part, _partner)), 32) + greatest(part, _partner)"
    return replicated.withColumn("tile", F.expr(tile_sql)).drop("_partner")


def replicate_probes_to_tiles(
    probes: DataFrame, grids: DataFrame, cell_keys: Sequence[str]
) -> DataFrame:
    """Replicate each probe so it shares a tile with every build row (``home``) in its cell.

    ``grids`` holds each cell's build and probe partition counts, ``host_parts`` and
    ``guest_parts``, which default to 1 and define its tile grid. Each probe is replicated down its
    grid column. A build row is also replicated along its grid row, and stays flagged ``home`` only
    there. Probe-only rows need not be compared with each other, so each is replicated just
    ``host_parts`` times, however many there are. Adds the column ``tile``.
    """
    skewed_cells = grids.filter("host_parts > 1 OR guest_parts > 1")
    skewed_cells = materialize(
        skewed_cells.select(*cell_keys, "host_parts", "guest_parts")
    )
    replicated = lookup_join(probes, skewed_cells, cell_keys).fillna(
        1, ["host_parts", "guest_parts"]
    )
    offsets_sql = "sequence(1 - host_parts, if(home, guest_parts - 1, 0))"
    grid_row_sql = "pmod(hash(node) + least(_step, 0L), host_parts)"
    grid_col_sql = "pmod(hash(node) + greatest(_step, 0L), guest_parts)"
    tile = F.expr(f"{grid_row_sql} * guest_parts + {grid_col_sql}")
    is_build = F.expr("home AND _step >= 0")
    replicated = replicated.withColumn("_step", F.explode(F.expr(offsets_sql)))
    return replicated.withColumns({"tile": tile, "home": is_build}).select(
        *probes.columns, "tile"
    )
