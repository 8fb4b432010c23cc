"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_TEXT_BATCH_SIZE = 128


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes (empty for null) without copying the whole batch.

    On bytes, ``split``, ``strip`` and ``lower`` only handle ASCII whitespace and the letters A-Z.
    """
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        for text in (
            texts.slice(start, _TEXT_BATCH_SIZE).cast(pa.large_binary()).to_pylist()
        ):
            yield text or b""


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate every ``range(start, start + count)``, returning range indices and values."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - (np.cumsum(counts) - counts))[range_idx],
    )


def bounded_slices(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most ``limit``. An oversized item gets its own slice."""
    cum_costs, start = np.cumsum(costs), 0
    while start < len(cum_costs):
        stop = np.searchsorted(
            cum_costs, cum_costs[start] - costs[start] + limit, side="right"
        )
        stop = max(int(stop), start + 1)
        yield slice(start, stop)
        start = stop


def list_array(
    sizes: Sequence[int] | np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
