"""Tokenization from a ``tokenizers`` file, with a per-worker cache of encoded words.

A tokenizer that splits text into words before merging assigns a word the same ids regardless of context.
Texts are therefore split into fragments at word boundaries, and only uncached fragments are sent to the
tokenizer. The result is identical to encoding each text in full.
"""

import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lossbook.llm.arrays import to_binary_column, flatten_binary_column, gather

# Per-worker fragment cache limit. When it is exceeded, the newer half is evicted, as it holds the rarer fragments.
REMEMBERED_BYTES = 8 << 20

_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
# If encoding this text in fragments changes its token ids, the encoder always falls back to whole texts.
_PROBE_TEXT = f"It's a test, isn't it?\nYes:  two   gaps.\n\nCafé! 12 km; x*y & $5 #1, 100%. toUpperCase {_LATIN_LETTERS} "


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTERS = _byte_mask(bytes(byte for byte in range(128) if chr(byte).isalpha()))
_WHITESPACE = _byte_mask(b" \n")
_FRAGMENT_START_BYTES = _WHITESPACE | _byte_mask(b".,;:!?#$%&*")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode(texts: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and per-text bounds, appending ``end_id`` to each text. No other special tokens are added."""
    ids, bounds = _get_encoder(path).encode(texts)
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def _word_ends(content: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces or newlines after a visible character, and of punctuation after an ASCII letter."""
    positions = np.flatnonzero(_FRAGMENT_START_BYTES.take(content[2:])) + 2
    prev_byte = content[positions - 1]
    lead_byte = content[positions - 2]
    # Two-byte UTF-8 characters from U+00C0 upward are never whitespace.
    follows_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte < 0xE0)
    )
    return positions[
        _LETTERS[prev_byte] | (follows_visible & _WHITESPACE[content[positions]])
    ]


def _flatten(sequences: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, bounds = [], [0]
    for sequence in sequences:
        ids += sequence
        bounds.append(len(ids))
    return np.array(ids, "<u4"), np.array(bounds)


class _CachingEncoder:
    """Tokenizer wrapper that caches the token ids of text fragments."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {
            ord(letter): self._as_model_sees(letter) for letter in _LATIN_LETTERS
        }
        self._spelling[ord(" ")] = self._as_model_sees(" a").removesuffix(
            self._as_model_sees("a")
        )
        self._fragments = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(1, np.int64)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT + " and ".join(added_tokens)])
        self._splits_words = np.array_equal(
            self._by_fragment(probe)[0], self._whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._by_fragment(texts) if self._splits_words else self._whole(texts)

    def _as_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(word for word, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten(map(self._text_ids, texts.to_pylist()))

    def _fragment_ids(self, fragments: pa.Array) -> Iterator[list[int]]:
        """Yield each fragment's token ids. Plain words skip the slow normalization and pre-tokenization steps."""
        plain_word_mask = pc.match_substring_regex(
            fragments, f"^ ?[{_LATIN_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        for text, is_plain_word in zip(
            fragments.to_numpy(zero_copy_only=False), plain_word_mask.tolist()
        ):
            yield (
                [token.id for token in tokenize(text.translate(translation_table))]
                if is_plain_word
                else self._text_ids(text)
            )

    def _by_fragment(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_bounds = flatten_binary_column(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_bounds] = is_boundary[_word_ends(content)] = True
        fragment_bounds = np.flatnonzero(is_boundary)
        dict_encoded = to_binary_column(content, fragment_bounds).dictionary_encode()
        cache_idx = self._remember(dict_encoded.dictionary)
        ids, bounds = gather(
            *gather(self._ids, self._bounds, cache_idx), dict_encoded.indices.to_numpy()
        )
        return ids, bounds[np.searchsorted(fragment_bounds, text_bounds)]

    def _remember(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each fragment, encoding and caching any misses. Fragments must be distinct."""
        if self._fragments.total_values_length > REMEMBERED_BYTES:
            n_retained = (
                np.searchsorted(
                    flatten_binary_column(self._fragments)[1],
                    REMEMBERED_BYTES // 2,
                    "right",
                )
                - 1
            )
            self._fragments, self._bounds = (
                self._fragments[:n_retained],
                self._bounds[: n_retained + 1],
            )
            self._ids = self._ids[: self._bounds[-1]]
        input_idx = pc.index_in(self._fragments, fragments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(fragments), -1)
        cache_idx[input_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._fragments) + np.arange(len(misses))

        new_fragments = fragments.take(misses)
        ids, bounds = _flatten(
            self._fragment_ids(new_fragments.cast(pa.large_string()))
        )
        self._fragments = pa.concat_arrays([self._fragments, new_fragments])
        self._bounds = np.concatenate([self._bounds, bounds[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        return cache_idx


@functools.lru_cache(maxsize=1)
def _get_encoder(path: str) -> _CachingEncoder:
    return _CachingEncoder(path)
