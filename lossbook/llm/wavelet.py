"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a sequence stored as bit planes and queried without decoding.

Plane 0 holds the most significant bit of every symbol. Each later plane holds the next bit, after a stable
sort by the previous bit. Rank and select queries on the planes locate any position or occurrence.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Symbols per chunk in bulk operations, sized so that the index arrays fit in the CPU cache.
_STRIDE = 1 << 16
_WORDS_PER_BLOCK = 4


def _plane_word_count(length: int) -> int:
    """Return the number of 64-bit words per plane, padded to whole blocks and allowing rank at ``length``."""
    return (length // (64 * _WORDS_PER_BLOCK) + 1) * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BitPlane:
    """Bit vector supporting rank and select. The rank directory is built lazily and adds 25% to its size."""

    words: np.ndarray
    length: int

    @cached_property
    def zeros(self) -> int:
        return self.length - int(np.bitwise_count(self.words).sum())

    @cached_property
    def _directory(self) -> tuple[np.ndarray, np.ndarray]:
        """Number of set bits before each block, and before each word within its block."""
        counts = np.bitwise_count(self.words).reshape(-1, _WORDS_PER_BLOCK)
        totals = counts.sum(axis=1, dtype=np.uint32)
        return (
            totals.cumsum(dtype=np.uint32) - totals,
            (counts.cumsum(axis=1, dtype=np.uint8) - counts).ravel(),
        )

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            (self.words[positions >> 6] >> (positions & 63).astype(np.uint64)) & 1
        ).astype(np.int64)

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block_ranks, word_ranks = self._directory
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        ones = (
            block_ranks[word_idx // _WORDS_PER_BLOCK]
            + word_ranks[word_idx]
            + np.bitwise_count(self.words[word_idx] & mask)
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        positions = np.zeros_like(ranks)
        for power in reversed(range(self.length.bit_length())):
            candidates = np.minimum(positions + (1 << power), self.length)
            positions = np.where(
                self.rank(bit, candidates) <= ranks, candidates, positions
            )
        return positions

    def descend(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit to their positions in the next plane."""
        return self.rank(bit, positions) + bit * self.zeros


@dataclass(frozen=True)
class WaveletMatrix:
    """Wavelet matrix over a sequence of token ids.

    A token's symbol is its index in ``alphabet``, which lists the distinct tokens by descending frequency.
    This minimizes the number of planes and leaves the top ones mostly zero, so they compress well.
    """

    alphabet: np.ndarray
    planes: list[BitPlane]
    length: int

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a non-empty sequence of token ids."""
        chunks = np.split(ids, range(_STRIDE, len(ids), _STRIDE))
        vocab_size = int(ids.max()) + 1
        counts = sum(np.bincount(chunk, minlength=vocab_size) for chunk in chunks)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_symbol = np.zeros(vocab_size, np.min_scalar_type(len(alphabet)))
        token_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols = np.concatenate([token_to_symbol.take(chunk) for chunk in chunks])

        depth = max(1, (len(alphabet) - 1).bit_length())
        buffer = np.zeros((depth, 8 * _plane_word_count(len(ids))), np.uint8)
        for level, packed in enumerate(buffer):
            zero_chunks, one_chunks = [], []
            for start in range(0, len(ids), _STRIDE):
                chunk = symbols[start : start + _STRIDE]
                bits = (chunk & (1 << (depth - 1 - level))) != 0
                packed[start // 8 : (start + len(bits) + 7) // 8] = np.packbits(
                    bits, bitorder="little"
                )
                zero_chunks.append(chunk.compress(~bits))
                one_chunks.append(chunk.compress(bits))
            np.concatenate(zero_chunks + one_chunks, out=symbols)
        return cls.from_bytes(alphabet, buffer, len(ids))

    @classmethod
    def from_bytes(cls, alphabet: np.ndarray, buffer, length: int) -> "WaveletMatrix":
        """Deserialize the output of :meth:`to_bytes` without copying the buffer."""
        words = np.frombuffer(buffer, "<u8").reshape(-1, _plane_word_count(length))
        return cls(
            alphabet.astype("<u4"), [BitPlane(plane, length) for plane in words], length
        )

    def to_bytes(self) -> bytes:
        """Serialize the planes, most significant first, as little-endian 64-bit words."""
        return b"".join(plane.words.tobytes() for plane in self.planes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        symbols = np.zeros_like(positions)
        for plane in self.planes:
            bits = plane.bits(positions)
            symbols = 2 * symbols + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[symbols]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of a token in ``[start, stop)``."""
        lower, upper = self._bottom_range(
            token, start, self.length if stop is None else stop
        )
        return int(upper - lower)

    def find(self, token: int) -> np.ndarray:
        """Return all positions of a token in ascending order."""
        positions = np.arange(*self._bottom_range(token, 0, self.length))
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort, starting from the last plane."""
        symbols, merged = np.zeros(
            (2, self.length), np.min_scalar_type(len(self.alphabet))
        )
        for power, plane in enumerate(reversed(self.planes)):
            symbols[plane.zeros :] |= 1 << power
            offsets = [0, plane.zeros]
            for start in range(0, self.length, _STRIDE):
                chunk = merged[start : start + _STRIDE]
                packed = plane.words[start // 64 : (start + _STRIDE) // 64].view(
                    np.uint8
                )
                bits = np.unpackbits(packed, count=len(chunk), bitorder="little").view(
                    bool
                )
                for bit, indices in enumerate(
                    (np.flatnonzero(~bits), np.flatnonzero(bits))
                ):
                    chunk[indices] = symbols[offsets[bit] : offsets[bit] + len(indices)]
                    offsets[bit] += len(indices)
            symbols, merged = merged, symbols
        return self.alphabet[symbols]

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        """Return the token's ``(plane, bit)`` pairs, or an empty list if the token does not occur."""
        symbols = np.flatnonzero(self.alphabet == token).tolist()
        max_shift = len(self.planes) - 1
        return [
            (plane, (symbol >> (max_shift - level)) & 1)
            for symbol in symbols
            for level, plane in enumerate(self.planes)
        ]

    def _bottom_range(self, token: int, start: int, stop: int) -> np.ndarray:
        """Map a token's occurrences in ``[start, stop)`` to their contiguous range after the last plane."""
        path = self._path(token)
        bounds = np.array([start, stop] if path else [0, 0])
        for plane, bit in path:
            bounds = plane.descend(bit, bounds)
        return bounds
