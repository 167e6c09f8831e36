"""Minimizers: content-defined positions that are the same for equal strings (Schleimer et al., "Winnowing", 2003)."""

from __future__ import annotations

import numpy as np

GRAM_BYTES = 4


def sliding_word_view(data: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return a view whose element ``i`` is ``data[i : i + n_bytes]`` read as a little-endian unsigned integer."""
    return np.ndarray(len(data) - n_bytes + 1, f"<u{n_bytes}", data, strides=(1,))


def compute_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum n-gram hash in each window ``[i, i + width)``, taking the last on ties."""
    hashes = sliding_word_view(data, GRAM_BYTES) * np.uint32(0x9E3779B1)
    keys = hashes.astype(np.uint64) << np.uint64(32) | ~np.arange(
        len(hashes), dtype=np.uint32
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return (~keys.astype(np.uint32)).astype(np.int64)


def find_window_runs(
    minimizers: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and size of each run of consecutive windows that share a minimizer within one text.

    ``minimizers`` holds the minimizer for each candidate window start, and ``offsets`` holds the text boundaries.
    """
    is_run_start = np.diff(minimizers, prepend=-1) != 0
    is_run_start[offsets[(offsets >= 0) & (offsets < len(minimizers))]] = True
    starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(offsets, starts, "right") - 1
    counts = (
        np.minimum(
            np.append(starts[1:], len(minimizers)), offsets[rows + 1] - length + 1
        )
        - starts
    )
    return rows[counts > 0], starts[counts > 0], counts[counts > 0]
