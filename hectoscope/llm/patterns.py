"""Plan sequence packing from the length histogram alone, at a cost independent of corpus size.

The method is non-negative least squares histogram packing (Krell et al., 2021).
"""

from __future__ import annotations

import bisect
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_RIDGE = 1e-9
_TOLERANCE = 1e-7


class Layout(NamedTuple):
    """A layout shared by ``repeats`` sequences: ``(length, count)`` runs and ``room`` free tokens."""

    room: int
    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, depth: int = 3, n_classes: int = 512
) -> list[Layout]:
    """Plan sequences of ``capacity`` tokens with exactly one slot for each piece in the histogram.

    Lengths are rounded up into at most ``n_classes`` buckets. A pattern is a combination of up to
    ``depth`` buckets that fills a sequence. The patterns' repeat counts are fitted to the histogram
    and rounded, and any remaining pieces are packed with best-fit decreasing.
    """
    bucket_width = math.ceil(capacity / n_classes)
    max_bucket = capacity // bucket_width
    buckets: list[list[int]] = [[] for _ in range(max_bucket + 1)]
    for length in sorted(histogram):
        buckets[min(math.ceil(length / bucket_width), max_bucket)].append(length)
    demand = np.array(
        [sum(histogram[length] for length in bucket) for bucket in buckets], np.float64
    )

    patterns = np.array(list(_integer_partitions(max_bucket, depth, max_bucket)))
    # Weight residuals by token count, since short leftover pieces are the easiest to pack later.
    repeats = np.rint(
        fit_repeats(patterns, demand, np.arange(max_bucket + 1) / max_bucket)
    ).astype(np.int64)

    remaining, layouts = Counter(histogram), []
    for pattern, target_repeats in zip(
        patterns[repeats > 0].tolist(), repeats[repeats > 0].tolist()
    ):
        layouts += _fill_pattern(
            [buckets[size] for size in pattern if size],
            target_repeats,
            remaining,
            capacity,
        )
    return _best_fit_decreasing(layouts, +remaining, capacity)


def fit_repeats(
    patterns: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Find the ``x >= 0`` that minimises ``|weights * (A x - demand)|`` using Lawson-Hanson NNLS.

    ``A[i, j]`` counts the occurrences of ``i`` in ``patterns[j]``. The number of active patterns
    never exceeds the number of rows, so the error from rounding is small.
    """
    squared_weights = np.square(weights)
    scale = max(demand.max(), 1)
    demand = demand / scale
    active = _ActiveSet(patterns, squared_weights, demand)
    x = np.empty(0)
    for _ in range(10 * len(demand)):
        active_patterns = patterns[active.columns]
        supply = np.bincount(
            active_patterns.ravel(), x.repeat(patterns.shape[1]), len(demand)
        )
        neg_gradient = (squared_weights * (demand - supply))[patterns.T].sum(axis=0)
        neg_gradient[active.columns] = 0
        if neg_gradient.max() <= _TOLERANCE:
            break
        active.add(int(neg_gradient.argmax()))
        x = np.append(x, 0)
        while (candidate := active.solution()).min(initial=1) <= 0:
            steps = np.where(
                candidate <= 0,
                x / np.maximum(x - candidate, np.finfo(float).tiny),
                np.inf,
            )
            blocking = int(steps.argmin())
            x = np.delete(x + steps[blocking] * (candidate - x), blocking)
            active.remove(blocking)
        x = candidate
    repeats = np.zeros(len(patterns))
    repeats[active.columns] = x * scale
    return repeats


class _ActiveSet:
    """The active patterns and their inverse Gram matrix, maintained by rank-one updates."""

    def __init__(
        self, patterns: np.ndarray, squared_weights: np.ndarray, demand: np.ndarray
    ):
        self._patterns = patterns
        self._squares = squared_weights
        self._targets = (squared_weights * demand)[patterns].sum(axis=1)
        self._inverse = np.empty((0, 0))
        self.columns: list[int] = []

    def add(self, column: int) -> None:
        self.columns.append(column)
        weighted = (
            np.bincount(self._patterns[column], minlength=len(self._squares))
            * self._squares
        )
        products = weighted[self._patterns[self.columns]].sum(axis=1)
        direction = np.append(-self._inverse @ products[:-1], 1)
        pivot = max(direction @ products, 0) + _RIDGE
        self._inverse = np.pad(self._inverse, (0, 1)) + np.outer(
            direction, direction / pivot
        )

    def remove(self, position: int) -> None:
        del self.columns[position]
        pivot = self._inverse[position]
        reduced = self._inverse - np.outer(pivot, pivot / pivot[position])
        self._inverse = np.delete(
            np.delete(reduced, position, axis=0), position, axis=1
        )

    def solution(self) -> np.ndarray:
        return self._inverse @ self._targets[self.columns]


def _integer_partitions(
    total: int, n_parts: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield all descending tuples of ``n_parts`` integers in ``[0, max_part]`` summing to ``total``."""
    if n_parts == 0:
        yield ()
        return
    for first in range(min(total, max_part), math.ceil(total / n_parts) - 1, -1):
        for rest in _integer_partitions(total - first, n_parts - 1, first):
            yield first, *rest


def _fill_pattern(
    slots: list[list[int]], target_repeats: int, remaining: Counter, capacity: int
) -> list[Layout]:
    """Fill a pattern up to ``target_repeats`` times, decrementing ``remaining`` in place.

    Each entry in ``slots`` lists the piece lengths that the slot accepts.
    """
    layouts = []
    while target_repeats:
        selected = Counter()
        for lengths in slots:
            length = next(
                (n for n in reversed(lengths) if remaining[n] > selected[n]), None
            )
            if length is None:
                return layouts
            selected[length] += 1
        repeats = min(
            target_repeats,
            *(remaining[length] // n_pieces for length, n_pieces in selected.items()),
        )
        remaining.subtract(
            {length: n_pieces * repeats for length, n_pieces in selected.items()}
        )
        layouts.append(
            Layout(
                capacity - sum(selected.elements()), tuple(selected.items()), repeats
            )
        )
        target_repeats -= repeats
    return layouts


def _best_fit_decreasing(
    layouts: list[Layout], residual: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack leftover pieces with best-fit decreasing, batching equal lengths and equal layouts."""
    layouts = sorted(layouts)
    for length, n_remaining in sorted(residual.items(), reverse=True):
        while n_remaining:
            best_fit_index = bisect.bisect_left(
                layouts, length, key=lambda layout: layout.room
            )
            fits_existing = best_fit_index < len(layouts)
            free_tokens, runs, repeats = (
                layouts.pop(best_fit_index)
                if fits_existing
                else (capacity, (), n_remaining)
            )
            n_pieces = min(free_tokens // length, n_remaining)
            n_filled = min(repeats, n_remaining // n_pieces)
            updated_layout = Layout(
                free_tokens - length * n_pieces, (*runs, (length, n_pieces)), n_filled
            )
            bisect.insort(layouts, updated_layout)
            if fits_existing and n_filled < repeats:
                bisect.insort(layouts, Layout(free_tokens, runs, repeats - n_filled))
            n_remaining -= n_pieces * n_filled
    return layouts
