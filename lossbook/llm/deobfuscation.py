"""Deobfuscate text with a noisy-channel model.

Each input character is a lattice slot with a few candidates: the character itself, a leetspeak substitution,
a word break, or a deletion if it is a repeated letter or a space inserted into a word. The channel model scores
each candidate, a character language model scores each resulting spelling, and Viterbi decoding finds the
lowest-cost path. All costs are negative natural log probabilities.

A lattice extends across ambiguous spaces: those between very short fragments, and those where the model prefers
continuing the word to ending it. Any other space ends a span, and each distinct span is decoded once.
"""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    lengths_to_bounds,
    gather,
    to_list_column,
    mix64,
    parent_indices,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from lossbook.llm.letters import BLANK, is_letter, padded_code_points
from lossbook.llm.tasks import map_batches, text_slices, with_text_columns

# Maps leetspeak digits and symbols to the letters they can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
}
_LEET_LOOKUP = np.array(
    [
        list(map(ord, LEETSPEAK.get(chr(code_point), "").ljust(2, "\0")))
        for code_point in range(128)
    ],
    np.uint32,
)

# Lattice decoding uses more memory per byte of text than other steps do.
DECODING_BATCH_BYTES = 2 << 20

# Channel model costs.
_LEET_LETTER_COST = 1.5
_SYMBOL_AS_BREAK_COST = 0.5
_DIGIT_AS_BREAK_COST = 4.0
_DROP_DOUBLE_LETTER_COST = 7.0
_JOIN_SINGLE_LETTER_COST = 0.5
_JOIN_LETTER_PAIRS_COST = 1.0
_JOIN_WORDS_COST = 4.0

# A space is ambiguous if both the cost of the word break and the saving from removing it exceed this threshold.
_UNLIKELY_BREAK_THRESHOLD = 2.5

# The language model conditions on the previous four characters of the same word, packed into 16 bits each.
_NGRAM_ORDER = 5
_BUCKET_BITS = 21
_NO_SYMBOL = 0
# Long spans are decoded in chunks of _STRETCH slots. After _SWEEPS batched passes, unconverged chunks run sequentially.
_STRETCH, _SWEEPS = 128, 6


@dataclass(frozen=True)
class CharacterModel:
    """An interpolated character 5-gram model. Counts are hashed into 2**21 buckets, regardless of corpus size."""

    counts: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "CharacterModel":
        """Fit the model by counting n-grams in the unobfuscated words of the corpus."""
        texts_df = docs.select(F.coalesce("text", F.lit("")).alias("text"))
        bucket_counts = (
            map_batches(texts_df, _count_plain_word_ngrams, "cell int, uses long")
            .groupBy("cell")
            .sum("uses")
            .toArrow()
        )
        counts = np.zeros(1 << _BUCKET_BITS, np.float32)
        counts[bucket_counts[0].to_numpy()] = bucket_counts[1].to_numpy()
        return cls(counts)

    def cost(self, histories: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each symbol given its history."""
        probs = np.full(len(symbols), 1 / 64, np.float32)
        for context_buckets, ngram_buckets in _ngram_buckets(histories, symbols):
            context_counts = self.counts[context_buckets]
            probs += (
                0.9
                * (
                    np.minimum(self.counts[ngram_buckets], context_counts)
                    - context_counts * probs
                )
                / (context_counts + 2)
            )
        return -np.log(probs)


class Lattice(NamedTuple):
    """Candidate ``symbols`` and their ``costs`` for each slot. Unused entries have infinite cost."""

    symbols: np.ndarray
    costs: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, spans: pa.Array) -> "Lattice":
        """Build the lattice for lowercase spans. Each span begins and ends with a word break."""
        chars, bounds = padded_code_points(spans)
        is_alpha = is_letter(chars)
        # A span with no letters is a number or punctuation, not an obfuscated word.
        is_leet = (_LEET_LOOKUP[np.minimum(chars, 127), 0] > 0) & np.repeat(
            segment_sums(is_alpha, bounds) > 0, np.diff(bounds)
        )
        chars = np.where(is_alpha | is_leet, chars, BLANK)

        # Collapse repeated characters to two slots, the second of them optional, and repeated blanks to one.
        runs = run_bounds(chars, parent_indices(bounds))
        slots_per_run = np.where(
            chars[runs[:-1]] == BLANK, 1, np.minimum(np.diff(runs), 2)
        )
        positions = concat_ranges(runs[:-1], slots_per_run)
        is_repeat = positions != np.repeat(runs[:-1], slots_per_run)
        is_elongated = np.repeat(np.diff(runs) > 2, slots_per_run)
        chars = chars[positions]
        is_alpha = is_alpha[positions]
        is_leet = is_leet[positions]
        bounds = np.searchsorted(positions, bounds)

        symbols = np.zeros((len(chars), 4), np.uint32)
        costs = np.full((len(chars), 4), np.inf, np.float32)
        symbols[:, 0], costs[:, 0] = np.where(is_alpha, chars, BLANK), 0
        leet_chars = chars[is_leet]
        symbols[is_leet, 1:3] = _LEET_LOOKUP[leet_chars]
        costs[is_leet, 1:3] = np.where(
            _LEET_LOOKUP[leet_chars], _LEET_LETTER_COST, np.inf
        )
        costs[is_leet, 0] = np.where(
            (leet_chars >= ord("0")) & (leet_chars <= ord("9")),
            _DIGIT_AS_BREAK_COST,
            _SYMBOL_AS_BREAK_COST,
        )
        costs[is_repeat, 3] = np.where(
            is_alpha & ~is_elongated, _DROP_DOUBLE_LETTER_COST, 0
        )[is_repeat]

        is_inner_blank = chars == BLANK
        is_inner_blank[bounds[:-1]] = is_inner_blank[bounds[1:] - 1] = False
        gaps = np.flatnonzero(is_inner_blank)
        beside_single = (chars[gaps - 2] == BLANK) | (chars[gaps + 2] == BLANK)
        between_pairs = (chars.take(gaps - 3, mode="clip") == BLANK) & (
            chars.take(gaps + 3, mode="clip") == BLANK
        )
        join_costs = [_JOIN_SINGLE_LETTER_COST, _JOIN_LETTER_PAIRS_COST]
        costs[gaps, 3] = np.select(
            [beside_single, between_pairs], join_costs, _JOIN_WORDS_COST
        )
        return cls(symbols, costs, bounds)

    def decode(self, model: CharacterModel) -> tuple[np.ndarray, np.ndarray]:
        """Decode spans of any length, returning the most likely letters and blanks along with the span bounds."""
        ambiguous_spans = np.flatnonzero(
            segment_sums(
                np.isfinite(self.costs[:, 1]) | np.isfinite(self.costs[:, 3]),
                self.bounds,
            )
        )
        chunk_counts = -(-np.diff(self.bounds)[ambiguous_spans] // _STRETCH)
        starts = np.repeat(
            self.bounds[ambiguous_spans], chunk_counts
        ) + _STRETCH * concat_ranges(0 * chunk_counts, chunk_counts)
        span_stops = np.repeat(self.bounds[ambiguous_spans + 1], chunk_counts)
        decoder = _ViterbiDecoder(
            self, model, starts, np.minimum(starts + _STRETCH, span_stops)
        )

        decoded = self.symbols[:, 0].copy()
        linked_chunks = np.flatnonzero(
            np.repeat(chunk_counts > 1, chunk_counts)
        ).tolist()
        boundary_histories = decoder.histories_at_cuts(
            linked_chunks, decoder.stops < span_stops
        )
        for slots, symbols in decoder.cheapest_paths(boundary_histories):
            decoded[slots] = symbols
        return decoded[decoded != _NO_SYMBOL], lengths_to_bounds(
            segment_sums(decoded != _NO_SYMBOL, self.bounds)
        )


class _ViterbiDecoder(NamedTuple):
    """A Viterbi decoder vectorized across the chunks of a lattice."""

    lattice: Lattice
    model: CharacterModel
    starts: np.ndarray
    stops: np.ndarray

    def steps(
        self, chunk: np.ndarray, history: np.ndarray, cost: np.ndarray
    ) -> Iterator[tuple]:
        """Run the forward pass, yielding each slot's states with their symbols, backpointers and end-of-chunk flags."""
        for offset in itertools.count():
            if not len(chunk):
                return
            parent, candidate = np.nonzero(
                np.isfinite(self.lattice.costs[self.starts[chunk] + offset])
            )
            chunk, history = chunk[parent], history[parent]
            slot = self.starts[chunk] + offset
            symbol = self.lattice.symbols[slot, candidate]
            is_epsilon = (symbol == _NO_SYMBOL) | (
                (symbol == BLANK) & (history == BLANK)
            )
            cost = (
                cost[parent]
                + self.lattice.costs[slot, candidate]
                + ~is_epsilon * self.model.cost(history, symbol)
            )
            history = np.where(
                symbol == BLANK,
                BLANK,
                np.where(is_epsilon, history, _extend_histories(history, symbol)),
            )

            # Among paths that reach a slot with the same history, only the lowest-cost one can be optimal.
            order = np.lexsort((cost, history, chunk))
            best = order[run_bounds(chunk[order], history[order])[:-1]]
            done = slot[best] + 1 == self.stops[chunk[best]]
            yield chunk[best], history[best], cost[best], symbol[best], parent[
                best
            ], done
            chunk, history, cost = (
                values[best[~done]] for values in (chunk, history, cost)
            )

    def cheapest_paths(
        self, boundary_histories: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Backtrack each chunk's lowest-cost path between its boundary histories, yielding slots and their symbols."""
        steps = list(
            self.steps(
                np.arange(len(self.starts)),
                boundary_histories[:-1],
                np.zeros(len(self.starts)),
            )
        )
        backpointers = np.zeros(0, np.int64)
        while steps:
            chunk, history, _, symbol, parent, done = steps.pop()
            final_states = np.flatnonzero(
                done & (history == boundary_histories[chunk + 1])
            )
            path_states = np.concatenate(
                [np.flatnonzero(~done)[backpointers], final_states]
            )
            yield self.starts[chunk[path_states]] + len(steps), symbol[path_states]
            backpointers = parent[path_states]

    def histories_at_cuts(
        self, linked_chunks: list[int], has_next: np.ndarray
    ) -> np.ndarray:
        """Return the history at the start of each chunk on the lowest-cost path through its whole span.

        Each of the ``linked_chunks`` starts from a guess and is decoded again whenever the previous chunk's exit states
        differ from its entry states. Paths quickly become independent of their initial state, so a few batched
        passes usually converge.
        """
        entry_states, exit_states, pending = (
            {chunk: {BLANK: 0.0} for chunk in linked_chunks},
            {},
            set(linked_chunks),
        )
        for iteration in itertools.takewhile(lambda _: pending, itertools.count()):
            batch = sorted(pending) if iteration < _SWEEPS else [min(pending)]
            exit_states |= self._exits({chunk: entry_states[chunk] for chunk in batch})
            pending.difference_update(batch)
            for chunk in batch:
                min_cost = min(cost for cost, _ in exit_states[chunk].values())
                relative_costs = {
                    history: round(cost - min_cost, 6)
                    for history, (cost, _) in exit_states[chunk].items()
                }
                if has_next[chunk] and relative_costs != entry_states[chunk + 1]:
                    entry_states[chunk + 1] = relative_costs
                    pending.add(chunk + 1)
        histories = np.full(len(self.starts) + 1, BLANK, np.uint64)
        for chunk in reversed(linked_chunks):
            _, histories[chunk] = exit_states[chunk][int(histories[chunk + 1])]
        return histories

    def _exits(
        self, entry_states: Mapping[int, Mapping[int, float]]
    ) -> dict[int, dict[int, tuple[float, int]]]:
        """Return the best path's cost and entry history for each chunk and exit history."""
        chunks, histories, costs = zip(
            *[
                (chunk_id, *state)
                for chunk_id in entry_states
                for state in entry_states[chunk_id].items()
            ]
        )
        entry_histories, exit_states = np.array(histories, np.uint64), {
            chunk: {} for chunk in entry_states
        }
        for *state, _, parent, done in self.steps(
            np.array(chunks), entry_histories, np.array(costs)
        ):
            for chunk, history, *cost_and_entry in zip(
                *[values[done].tolist() for values in (*state, entry_histories[parent])]
            ):
                exit_states[chunk][history] = tuple(cost_and_entry)
            entry_histories = entry_histories[parent[~done]]
        return exit_states


class Restored(NamedTuple):
    """Deobfuscated texts, stored as sequences of ``spans`` plus the decoded code points of each distinct span."""

    spans: Words
    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, model: CharacterModel) -> "Restored":
        words = Words.of(pc.utf8_lower(texts))
        spans = _merge_adjacent_words(
            words, _is_between_fragments(words, 2) | _is_unlikely_break(words, model)
        )
        return cls(spans, *Lattice.of(spans.distinct).decode(model))

    def texts(self) -> list[str]:
        """Return each text as lowercase words separated by single spaces."""
        chars, bounds = gather(self.points, self.bounds, self.spans.codes)
        parts = np.split(chars, bounds[self.spans.bounds[1:-1]])
        return [" ".join(part.tobytes().decode("utf-32-le").split()) for part in parts]


def deobfuscate_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add ``restored``, the lowercased and deobfuscated words of ``text``. Null text becomes an empty string."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def deobfuscate_batch(texts: pa.Array) -> Sequence:
        return [Restored.of(texts, broadcast_model.value).texts()]

    return with_text_columns(
        docs, deobfuscate_batch, "restored string", DECODING_BATCH_BYTES
    )


def _extend_histories(histories: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return (histories << 16) | (symbols & 0xFFFF)


def _ngram_buckets(
    histories: np.ndarray, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of the contexts and of the full n-grams for each order, starting with unigrams."""
    for context_length in range(_NGRAM_ORDER):
        context_hash = mix64(
            (histories & ((1 << 16 * context_length) - 1)) * GOLDEN_GAMMA
            + (context_length + 1)
        )
        ngram_hash = (context_hash + symbols) * GOLDEN_GAMMA
        yield (context_hash >> (64 - _BUCKET_BITS)).view(np.int64), (
            ngram_hash >> (64 - _BUCKET_BITS)
        ).view(np.int64)


def _count_plain_word_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    counts = np.zeros(1 << _BUCKET_BITS, np.int64)
    for batch in text_slices(batches, DECODING_BATCH_BYTES):
        raw_words = Words.of(pc.utf8_lower(batch["text"]))
        words = _merge_adjacent_words(raw_words, _is_between_fragments(raw_words, 1))
        trimmed = pc.utf8_trim(words.distinct, ".,;:!?\"'()").dictionary_encode()
        word_counts = np.bincount(
            trimmed.indices.to_numpy()[words.codes], minlength=len(trimmed.dictionary)
        )
        chars, bounds = padded_code_points(trimmed.dictionary)
        is_tripled = (
            (chars == np.roll(chars, 1))
            & (chars == np.roll(chars, 2))
            & (chars != BLANK)
        )
        is_plain = pc.utf8_is_alpha(trimmed.dictionary).to_numpy(
            zero_copy_only=False
        ) & (segment_sums(is_tripled, bounds) == 0)
        chars, bounds = gather(chars, bounds, np.flatnonzero(is_plain))

        positions = concat_ranges(0 * bounds[1:], np.diff(bounds))
        histories = np.zeros(len(chars), np.uint64)
        for lag in range(_NGRAM_ORDER - 1, 0, -1):
            histories = _extend_histories(
                histories, np.where(positions >= lag, np.roll(chars, lag), 0)
            )
        weights = np.repeat(word_counts[is_plain], np.diff(bounds)) * (positions > 0)
        for bucket_pair in _ngram_buckets(histories, chars):
            for buckets in bucket_pair:
                np.add.at(counts, buckets, weights)
    nonzero_buckets = np.flatnonzero(counts)
    yield nonzero_buckets, counts[nonzero_buckets]


def _is_between_fragments(words: Words, max_length: int) -> np.ndarray:
    """Flag words whose trailing space is inside a run of three or more very short words, as in ``sp ac ed``."""
    pattern = rf"""^["'(]?.{{1,{max_length}}}[.,;:!?"')]*$"""
    is_short = pc.match_substring_regex(words.distinct, pattern).to_numpy(
        zero_copy_only=False
    )
    short_mask = np.pad(is_short[words.codes], (1, 2))
    text_ids = np.pad(parent_indices(words.bounds), (1, 2), constant_values=-1)
    is_short_triple = (
        short_mask[:-2]
        & short_mask[1:-1]
        & short_mask[2:]
        & (text_ids[:-2] == text_ids[2:])
    )
    return is_short_triple[:-1] | is_short_triple[1:]


def _is_unlikely_break(words: Words, model: CharacterModel) -> np.ndarray:
    """Flag words where the model strongly prefers joining the next word over a word break."""
    chars, bounds = padded_code_points(words.distinct)
    chars = np.where(is_letter(chars), chars, BLANK)
    end_histories = np.full(len(bounds) - 1, BLANK, np.uint64)
    for lag in range(_NGRAM_ORDER, 1, -1):
        symbols = chars[np.maximum(bounds[1:] - lag, bounds[:-1])]
        end_histories = np.where(
            symbols == BLANK, BLANK, _extend_histories(end_histories, symbols)
        )
    break_costs = (end_histories != BLANK) * model.cost(
        end_histories, np.full(len(end_histories), BLANK, np.uint32)
    )

    is_unlikely = break_costs[words.codes] > _UNLIKELY_BREAK_THRESHOLD
    is_unlikely[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = False
    left_codes = words.codes[is_unlikely]
    next_chars = chars[bounds[words.codes[np.flatnonzero(is_unlikely) + 1]] + 1]
    split_costs = break_costs[left_codes] + model.cost(
        np.full(len(left_codes), BLANK, np.uint64), next_chars
    )
    is_unlikely[is_unlikely] = (
        split_costs - model.cost(end_histories[left_codes], next_chars)
        > _UNLIKELY_BREAK_THRESHOLD
    ) & (next_chars != BLANK)
    return is_unlikely


def _merge_adjacent_words(words: Words, merge_with_next: np.ndarray) -> Words:
    """Merge each word flagged in ``merge_with_next`` and the following word into one space-separated span."""
    span_starts = np.flatnonzero(~np.roll(merge_with_next, 1))
    lengths = np.diff(span_starts, append=len(merge_with_next))
    multiword_spans = np.flatnonzero(lengths > 1)
    span_words = words.distinct.take(
        words.codes[
            concat_ranges(span_starts[multiword_spans], lengths[multiword_spans])
        ]
    )
    joined = pc.binary_join(
        to_list_column(span_words, lengths_to_bounds(lengths[multiword_spans])), " "
    ).dictionary_encode()
    codes = words.codes[span_starts]
    codes[multiword_spans] = len(words.distinct) + joined.indices.to_numpy()
    return Words(
        pa.concat_arrays([words.distinct, joined.dictionary]),
        codes,
        np.searchsorted(span_starts, words.bounds),
    )
