"""NumPy helpers for ragged arrays: sequences stored in one flat array, with ``bounds`` holding their offsets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def deterministic_random(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers that are reproducible across machines and NumPy versions."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * GOLDEN_GAMMA
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to bounds."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def gather(
    values: np.ndarray, bounds: np.ndarray, selection: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected sequences and their new bounds."""
    starts = bounds[selection]
    lengths = bounds[1:][selection] - starts
    return values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each sequence. Empty sequences sum to 0."""
    non_empty = np.flatnonzero(np.diff(bounds))
    non_empty_sums = np.add.reduceat(values, bounds[non_empty], axis=0)
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), non_empty_sums.dtype)
    totals[non_empty] = non_empty_sums
    return totals


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices where a 2D mask is true. Much faster than ``np.nonzero``."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def batch_bounds(sizes: np.ndarray, limit: int) -> np.ndarray:
    """Batch consecutive items and return the bounds. A batch exceeds ``limit`` by at most the size of its last item."""
    return run_bounds(lengths_to_bounds(sizes)[:-1] // limit)


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value bounds of a string or binary column. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary column holding the raw bytes of each sequence."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list column with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_list_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the elements and bounds of a numeric list column. Null lists are treated as empty."""
    return column.flatten().to_numpy(), lengths_to_bounds(
        pc.list_value_length(column).fill_null(0).to_numpy()
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and value bounds of a string column. The column must not contain nulls."""
    utf32_bytes = flatten_binary_column(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_bounds(
        pc.utf8_length(texts).to_numpy()
    )


class Words(NamedTuple):
    """Tokenized, dictionary-encoded texts. ``codes`` holds indices into the ``distinct`` words."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts)
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = tokens.flatten().dictionary_encode()
        lengths = pc.list_value_length(tokens).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_bounds(lengths)
        )
