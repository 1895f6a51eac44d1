"""N-gram feature extraction from words for character-level models."""

import functools
import sys
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lossbook.llm.arrays import GOLDEN_GAMMA, code_points

BLANK = ord(" ")


@functools.cache
def _letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def is_letter(chars: np.ndarray) -> np.ndarray:
    """Return whether each code point is a Unicode letter."""
    return _letter_table()[chars]


def padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides, and return the code points and per-word bounds."""
    return code_points(pc.binary_join_element_wise("", words, "", " "))


def ngram_hashes(
    chars: np.ndarray, orders: Collection[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the hash of the n-gram starting at each position, and a validity mask.

    ``chars`` holds letter and space code points. An n-gram is valid if it has a letter and no interior spaces.
    """
    size, max_order = len(chars), max(orders)
    padded = np.append(chars, np.full(max_order, BLANK, chars.dtype))
    letter_mask = padded != BLANK
    hashes = np.zeros(size, np.uint64)
    for order in range(1, max_order + 1):
        hashes = ((hashes ^ (hashes >> 29)) + padded[order - 1 :][:size]) * GOLDEN_GAMMA
        if order in orders and order <= 2:
            yield hashes, letter_mask[:size] | letter_mask[order - 1 :][:size]
        elif order in orders:
            yield hashes, np.logical_and.reduce(
                [letter_mask[offset:][:size] for offset in range(1, order - 1)]
            )
