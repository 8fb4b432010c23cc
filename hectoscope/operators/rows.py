"""Row-level profiling: duplicate detection and first and last rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import column, get_columns_by_family, quoted
from hectoscope.functions.frames import union_with_label
from hectoscope.functions.numeric import nan_to_null, pack_null_flags
from hectoscope.operators.joins import join_summary
from hectoscope.operators.ranking import top_k
from hectoscope.sizing import fits_task

_DIGEST_COLUMNS = ("high", "low")


def normalize_for_comparison(df: DataFrame) -> DataFrame:
    """Replace NaN with null and cast nested columns, which may not be orderable, to strings."""
    casts = {
        name: column(name).cast("string") for name in get_columns_by_family(df, "other")
    }
    return nan_to_null(df.withColumns(casts) if casts else df)


def row_hash(col_names: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns that, unlike Spark's, is sensitive to null positions."""
    return F.xxhash64(
        F.lit(seed), *pack_null_flags(col_names).values(), *map(column, col_names)
    )


def count_row_patterns(df: DataFrame, row_key: str | None = None) -> DataFrame:
    """Count rows by null pattern and, for duplicates, by content, ignoring ``row_key``.

    Each set of ``n`` > 1 identical rows yields one record with its digest (``high``, ``low``) and
    minimum ``key``. Unique rows are aggregated by null pattern, with a null digest. Null flags are
    ordered by column name.

    Only digests are shuffled, regardless of row width. They are 128 bits, so the collision
    probability is about one in 10**15 even for a trillion rows.
    """
    null_flags = pack_null_flags(sorted(name for name in df.columns if name != row_key))
    bitmask_cols = (bitmask.alias(name) for name, bitmask in null_flags.items())
    min_key = F.min(column(row_key) if row_key else F.lit(0)).alias("key")
    counts_df = (
        normalize_for_comparison(df)
        .groupBy(*bitmask_cols, *_digest(df, row_key))
        .agg(F.count("*").alias("n"), min_key)
    )
    duplicate_id_cols = (
        F.expr(f"if(n > 1, {name}, null) AS {name}")
        for name in (*_DIGEST_COLUMNS, "key")
    )
    return counts_df.groupBy(*null_flags, *duplicate_id_cols).agg(F.sum("n").alias("n"))


def filter_duplicate_rows(patterns_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`count_row_patterns` to duplicate rows."""
    return patterns_df.filter("high IS NOT NULL").select(*_DIGEST_COLUMNS, "key", "n")


def notable_rows(
    df: DataFrame, duplicates_df: DataFrame, row_key: str | None = None, k: int = 10
) -> DataFrame:
    """Return up to ``k`` rows of each ``kind`` (first, last and repeated), ranked from 1.

    Rows are ordered by ``row_key``, or by all columns if there is no key. Each is returned as the
    struct ``row`` with an occurrence count ``n``. ``duplicates_df`` is the output of
    :func:`filter_duplicate_rows` on materialized row pattern counts.
    """
    sort_key = f"row.{quoted(row_key)}" if row_key else "row"
    candidates_df = (
        _head_tail_candidates(df, row_key, k) if row_key and not fits_task(df) else df
    )
    rows_df = normalize_for_comparison(candidates_df).selectExpr(
        "struct(*) AS row", "1L AS n"
    )
    # orderBy with limit keeps k rows per task, avoiding a full sort and shuffle.
    dfs_by_kind = {
        "first": rows_df.orderBy(sort_key).limit(k),
        "last": rows_df.orderBy(F.desc(sort_key)).limit(k),
        "repeated": _top_duplicate_candidates(df, duplicates_df, row_key, k)
        .orderBy(F.desc("n"), sort_key)
        .limit(k),
    }
    order_by = [
        F.desc("n"),
        F.expr(f"if(kind = 'last', {sort_key}, null)").desc(),
        sort_key,
    ]
    return top_k(union_with_label(dfs_by_kind, "kind"), ["kind"], order_by, k).select(
        "kind", "rank", "row", "n"
    )


def _head_tail_candidates(df: DataFrame, row_key: str, k: int) -> DataFrame:
    """Return a superset of the first and last ``k`` rows, using a filter that allows file skipping.

    The filter bounds come from scanning only the keys and hashing them into ``k`` buckets. A key
    greater than every bucket's minimum has at least ``k`` keys before it.
    """
    key = column(row_key)
    buckets = (
        df.groupBy(F.pmod(F.xxhash64(key), k))
        .agg(F.min(key), F.max(key))
        .dropna()
        .collect()
    )
    if len(buckets) < k:
        return df
    _, min_keys, max_keys = zip(*buckets)
    return df.filter(key.isNull() | (key <= max(min_keys)) | (key >= min(max_keys)))


def _top_duplicate_candidates(
    df: DataFrame, duplicates_df: DataFrame, row_key: str | None, k: int
) -> DataFrame:
    """Return the full ``row`` and count ``n`` for each candidate top-``k`` duplicate."""
    candidates_df = duplicates_df.orderBy(F.desc("n"), "key").limit(k)
    counts = [row.n for row in candidates_df.collect()]
    if not row_key and len(counts) == k:
        # Keep all ties: they are broken by row content, which the digests do not preserve.
        candidates_df = duplicates_df.filter(F.col("n") >= counts[-1])
    non_key_cols = [name for name in df.columns if name != row_key]
    rows_df = normalize_for_comparison(df if counts else df.limit(0))
    rows_df = rows_df.select(
        *_digest(df, row_key), F.struct(*map(column, non_key_cols)).alias("row")
    )
    matched_df = join_summary(rows_df, candidates_df, _DIGEST_COLUMNS).distinct()
    fields = (
        F.col("key" if c == row_key else f"row.{quoted(c)}").alias(c)
        for c in df.columns
    )
    return matched_df.select(F.struct(*fields).alias("row"), "n")


def _digest(df: DataFrame, row_key: str | None) -> list[Column]:
    non_key_cols = [name for name in df.columns if name != row_key]
    return [
        row_hash(non_key_cols, seed).alias(name)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    ]
