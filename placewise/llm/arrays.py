"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    totals[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], dtype=totals.dtype
    )
    return totals


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is several times faster than hash-based ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including ``len(data)``, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each slice of ``data``."""
    blocks = sliding_uint64(data)
    hashes = (
        mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_slices = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_slices] - 1) // 8
    slice_indices = np.repeat(long_slices, n_extra_blocks)
    byte_offsets = 8 * concat_ranges(np.ones_like(long_slices), n_extra_blocks)
    extra_blocks = (
        blocks[starts[slice_indices] + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[slice_indices] - byte_offsets, 8)]
    )
    np.add.at(
        hashes,
        slice_indices,
        mix64(mix64(extra_blocks) + byte_offsets.astype(np.uint64)),
    )
    return mix64(hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` values."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined ^= combined >> 29
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)
