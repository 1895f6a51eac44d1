"""Column-wise suffix sorting for string collections (Bauer, Cox, Rosone and Sciortino, 2012).

The strings are right-aligned. Each round inserts one more symbol of every string, and therefore one more suffix,
into the collection's Burrows-Wheeler transform (BWT). The row of the new suffix ``cS`` is the rank of ``S``'s
symbol ``c`` in the partial BWT. Its longest common prefix (LCP) with an adjacent suffix ``cT`` is one symbol longer
than the minimum LCP between the rows of ``S`` and ``T``. Each round reads one column and never compares strings.

Each symbol packs eight bytes, which reduces both rounds and rows by a factor of eight. LCPs are still measured in
bytes, and a row's BWT symbol holds the bytes preceding its suffix, so every byte position remains covered.
"""

from typing import NamedTuple

import numpy as np

SYMBOL_BYTES = 8
MAX_STRING_LENGTH = np.iinfo(np.uint16).max

# Sentinel BWT symbol for a suffix that spans its whole string. It sorts last and never occurs in valid UTF-8.
_END_MARKER = np.uint64(2**64 - 1)
_ROW_BITS = 32
_ROW_MASK = 2**_ROW_BITS - 1
_BYTE_PLACE_VALUES = np.uint64(256) ** np.arange(SYMBOL_BYTES, dtype=np.uint64)


class Collection(NamedTuple):
    """The partial BWT of a string collection, with one row per inserted suffix. Empty suffixes come first.

    Attributes:
        transform: The symbol preceding each row's suffix.
        prefixes: The LCP length, in bytes, of each row's suffix and the previous row's.
        suffixes: The start offset of each row's suffix in the concatenated symbols of all strings.
        cursors: The row of each string's longest inserted suffix, while it has symbols ``left`` to insert.
        columns: The symbols not yet inserted into the BWT, in column-major order.
    """

    transform: np.ndarray
    prefixes: np.ndarray
    suffixes: np.ndarray
    cursors: np.ndarray
    left: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, bounds: np.ndarray) -> "Collection":
        """Initialize with the empty suffixes. Each string's length must be a positive multiple of ``SYMBOL_BYTES``."""
        symbols = data.view(">u8").astype(np.uint64)
        ends = bounds[1:] // SYMBOL_BYTES
        lengths = np.diff(ends, prepend=0)
        num_strings = len(ends)
        distance_to_end = (np.repeat(ends, lengths) - np.arange(len(symbols))).astype(
            np.uint16
        )
        last_column, pending_columns = np.split(
            symbols[np.argsort(distance_to_end, kind="stable")], [num_strings]
        )
        return cls(
            last_column,
            np.zeros(num_strings, np.uint16),
            ends.astype(np.int32),
            np.arange(num_strings),
            lengths,
            pending_columns,
        )

    def extended(self, max_rounds: int) -> "Collection":
        """Return the collection after up to ``max_rounds`` more rounds, stopping early if the BWT is complete."""
        _, lcp, suffixes, cursors, remaining, _ = self
        num_consumed = int(np.clip(remaining - 1, 0, max_rounds).sum())
        alphabet, codes = np.unique(
            np.concatenate(
                [self.transform, self.columns[:num_consumed], [_END_MARKER]]
            ),
            return_inverse=True,
        )
        bwt, columns = np.split(codes[:-1], [len(self.transform)])
        num_strings = len(remaining)
        cursors = cursors.copy()
        remaining = remaining.copy()
        sorted_keys = np.sort(_keys(bwt, np.arange(len(bwt))))

        for _ in range(min(max_rounds, remaining.max(initial=0))):
            active = np.flatnonzero(remaining)
            num_rows = len(bwt) + len(active)
            ranks = np.searchsorted(
                sorted_keys, _keys(bwt[cursors[active]], cursors[active])
            )
            # Only inserted rows and the rows directly after them have a new predecessor, and so need a new LCP.
            changed = np.concatenate(
                [ranks[ranks > 0], ranks[num_strings + ranks + 1 < num_rows] + 1]
            )
            new_lcp = _common_prefix_lengths(
                sorted_keys[changed - 1], sorted_keys[changed], lcp, alphabet
            )

            remaining[active] -= 1
            has_more = remaining[active] > 0
            column = np.full(len(active), len(alphabet) - 1)
            column[has_more], columns = np.split(columns, [np.count_nonzero(has_more)])
            new_rows = num_strings + ranks
            is_existing = np.ones(num_rows, bool)
            is_existing[new_rows] = False
            bwt = _insert_rows(bwt, is_existing, new_rows, column)
            suffixes = _insert_rows(
                suffixes, is_existing, new_rows, suffixes[cursors[active]] - 1
            )
            lcp = _insert_rows(lcp, is_existing, num_strings + changed, new_lcp)
            cursors[active] = new_rows
            # Existing rows keep their relative order, so their keys stay sorted and the new keys can be merged in.
            sorted_keys = (sorted_keys & ~_ROW_MASK) | np.flatnonzero(is_existing).take(
                sorted_keys & _ROW_MASK
            )
            new_keys = np.sort(_keys(column, new_rows))
            sorted_keys = np.insert(
                sorted_keys, np.searchsorted(sorted_keys, new_keys), new_keys
            )
        return Collection(
            alphabet[bwt],
            lcp,
            suffixes,
            cursors,
            remaining,
            self.columns[num_consumed:],
        )

    def repeats(self, length: int, eligible: np.ndarray) -> np.ndarray:
        """Return the sorted ``eligible`` byte positions whose next ``length`` bytes recur at another eligible one.

        Positions only match if they have the same offset within a symbol, so the caller must align the strings.
        """
        bwt, lcp, suffixes = (array[len(self.left) :] for array in self[:3])
        is_duplicate = np.zeros(len(eligible), bool)
        for leading_bytes in range(SYMBOL_BYTES):
            starts = SYMBOL_BYTES * suffixes - leading_bytes
            rows = np.flatnonzero(eligible[starts])
            # Rows in an LCP interval match from the suffix start; their BWT symbols show if the leading bytes match too.
            interval_ids = np.cumsum(lcp < length - leading_bytes)[rows]
            preceding = bwt[rows] % _BYTE_PLACE_VALUES[leading_bytes]
            order = np.lexsort((preceding, interval_ids))
            duplicates = np.flatnonzero(
                (np.diff(interval_ids[order]) == 0) & (np.diff(preceding[order]) == 0)
            )
            is_duplicate[
                starts[rows[order[np.concatenate([duplicates, duplicates + 1])]]]
            ] = True
        return np.flatnonzero(is_duplicate)


def _keys(symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Build integer sort keys that order rows by symbol, then by row index."""
    return (symbols << _ROW_BITS) | rows


def _insert_rows(
    existing: np.ndarray, is_existing: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    merged = np.zeros(len(is_existing), existing.dtype)
    merged[is_existing] = existing
    merged[rows] = values
    return merged


def _common_prefix_lengths(
    prev_keys: np.ndarray, keys: np.ndarray, lcp: np.ndarray, alphabet: np.ndarray
) -> np.ndarray:
    """Return the LCP lengths of adjacent suffixes, each keyed by its first symbol and the row of its remainder."""
    differing_bits = alphabet[prev_keys >> _ROW_BITS] ^ alphabet[keys >> _ROW_BITS]
    lengths = SYMBOL_BYTES - np.searchsorted(
        _BYTE_PLACE_VALUES, differing_bits, "right"
    )
    same_symbol = np.flatnonzero(differing_bits == 0)
    lengths[same_symbol] += _range_minima(
        lcp,
        (prev_keys[same_symbol] & _ROW_MASK) + 1,
        (keys[same_symbol] & _ROW_MASK) + 1,
    )
    return lengths


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table. Ranges must be non-empty."""
    levels = np.frexp(stops - starts)[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(len(table) - 1):
        half = 1 << level
        np.minimum(
            table[level, :-half], table[level, half:], out=table[level + 1, :-half]
        )
    return np.minimum(table[levels, starts], table[levels, stops - (1 << levels)])
