"""NumPy helpers for ragged arrays: many short lists concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def count_distinct_pairs(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (key, value) pairs with counts. Values must fit in 32 bits."""
    packed = np.sort(keys.astype(np.int64) << 32 | values.astype(np.int64))
    starts = run_starts(packed)
    distinct = packed[starts]
    return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(starts, append=len(packed))


def slices_within_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to `budget`; oversized elements get their own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, end)
        start = end
