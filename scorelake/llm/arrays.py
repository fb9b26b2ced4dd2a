"""NumPy helpers for ragged arrays, which tasks store as a flat array plus offsets."""

import numpy as np
import pandas as pd
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(first_column: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Flag rows that differ from the previous row in any column. The first row is always flagged."""
    changed = np.ones(len(first_column), bool)
    changed[1:] = first_column[1:] != first_column[:-1]
    for column in other_columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal rows."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def first_occurrence_indices(
    first_column: np.ndarray, *other_columns: np.ndarray
) -> np.ndarray:
    """Return the index of each row's first occurrence. All columns must be 64-bit.

    Rows are matched by hash. On a hash collision, the row is treated as its own first occurrence.
    """
    row_hashes = first_column.view(np.uint64)
    for column in other_columns:
        row_hashes = mix64(row_hashes) + column.view(np.uint64)
    codes, _ = pd.factorize(row_hashes)
    first_indices = np.flatnonzero(changes(np.maximum.accumulate(codes)))[codes]
    for column in other_columns:
        collisions = np.flatnonzero(column[first_indices] != column)
        first_indices[collisions] = collisions
    return first_indices


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions inside any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a string array, treating nulls as empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]
