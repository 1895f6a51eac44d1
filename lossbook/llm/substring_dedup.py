"""Deduplicate substrings using content-defined chunking with a gear rolling hash.

A chunk starts at each word where the hash of the preceding 16 bytes is no greater than at either adjacent word.
Boundaries depend only on nearby text, so a passage is chunked the same way wherever it appears, and an insertion
affects only the chunks around it.

A run of consecutive chunks is removed if it is long enough and the same sequence of digests has occurred
earlier. Chunks average three words, so a duplicate is located to within a few words of its boundaries, while text
that only combines short phrases from different places is left unchanged.
"""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    flatten_binary_column,
    deterministic_random,
    to_list_column,
    parent_indices,
    run_bounds,
    segment_sums,
)
from lossbook.llm.tasks import map_texts, select_corpus_columns
from lossbook.operators.skew import skew_join
from lossbook.sources.workspace import materialize, materialize_steps

_GEAR = deterministic_random(256, seed=8).astype(np.uint16)
_SPACE = ord(" ")
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# Number of spaces prepended to each text so that its rolling hashes do not depend on the previous text.
_MARGIN = 16


def dedup_substrings(docs: DataFrame, run_words: int = 38) -> DataFrame:
    """Remove duplicate chunk runs of at least ``run_words`` words, as defined by :meth:`Chunks.runs`.

    The first occurrence, ordered by document id and then position, is kept. Line breaks and spaces are treated as
    equal. The chunks at either end of a passage include surrounding text, so they are not removed. The default
    accounts for this: two copies of a 51-word passage fail to share a run in about 1 of 2,000 cases.

    Each input row produces one output row. Rows with the same id are not compared with each other, and a row with
    a null id is compared only with itself. Null text becomes an empty string, and other columns are ignored.
    Empty input produces empty output.

    Returns:
        ``doc_id``, ``removed_chars``, ``removed_spans`` (``start`` and exclusive ``end`` as character offsets in
        the original text) and the deduplicated ``text``.
    """
    texts_df = select_corpus_columns(docs).withColumn(
        "row", F.struct("doc_id", F.hash("text").alias("content"))
    )

    def find_duplicate_runs() -> DataFrame:
        runs_type = "array<struct<digest: long, start: int, end: int>>"
        schema = f"row struct<doc_id: long, content: int>, fresh {runs_type}, again {runs_type}"
        runs_df = materialize(
            map_texts(texts_df, lambda batch: _extract_runs(batch, run_words), schema)
        )
        occurrences_df = runs_df.select("row.*", F.inline("fresh"))
        doc_id_ranges_df = occurrences_df.groupBy("digest").agg(
            F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
        )
        shared_digests_df = materialize(
            doc_id_ranges_df.where(F.col("earliest") < F.col("latest")).drop("latest")
        )
        duplicates_df = skew_join(
            occurrences_df, shared_digests_df, "digest", spread_by="doc_id", how="inner"
        ).where("doc_id > earliest")
        cross_doc_spans_df = duplicates_df.select(
            F.struct("doc_id", "content").alias("row"), "start", "end"
        )
        all_spans_df = cross_doc_spans_df.union(
            runs_df.select("row", F.inline("again")).drop("digest")
        )
        return all_spans_df.groupBy("row").agg(
            F.collect_list(F.struct("start", "end")).alias("runs")
        )

    annotated_df = texts_df.join(
        materialize_steps(docs.sparkSession, find_duplicate_runs), "row", "left"
    )
    schema = "doc_id long, removed_chars long, removed_spans array<struct<start: long, end: long>>, text string"
    return map_texts(annotated_df, _remove_runs, schema)


def gear_hashes(content: np.ndarray) -> np.ndarray:
    """Compute the 16-bit ``hash = (hash << 1) + GEAR[byte]`` at every byte. Each step doubles the window size."""
    hashes = _GEAR[content]
    for step in (1, 2, 4, 8):
        hashes[step:] += hashes[:-step] << step
    return hashes


class Chunks(NamedTuple):
    """Ordered chunks or chunk runs as parallel arrays: text index, digest, word count, and start/end byte offsets."""

    text: np.ndarray
    digests: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chunks":
        """Split texts into chunks, excluding the whitespace between chunks."""
        padded, text_bounds = flatten_binary_column(
            pc.binary_join_element_wise(" " * _MARGIN, texts, " ", "")
        )
        content = padded.tobytes().translate(_WHITESPACE_TO_SPACE)
        byte_values = np.frombuffer(content, np.uint8)
        word_starts, word_ends = (
            (np.flatnonzero(np.diff(byte_values == _SPACE)) + 1).reshape(-1, 2).T
        )
        word_bounds = np.searchsorted(word_starts, text_bounds)
        text_indices = parent_indices(word_bounds)
        hashes = gear_hashes(byte_values)[word_starts - 1]

        is_boundary = np.ones(len(hashes) + 1, bool)
        is_boundary[1:-1] &= hashes[1:] <= hashes[:-1]
        is_boundary[:-2] &= (hashes[:-1] <= hashes[1:]) | (
            text_indices[:-1] != text_indices[1:]
        )
        is_boundary[word_bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        text_indices = text_indices[chunk_bounds[:-1]]
        starts = word_starts[chunk_bounds[:-1]]
        ends = word_ends[chunk_bounds[1:] - 1]
        chunk_bytes = map(
            content.__getitem__, map(slice, starts.tolist(), ends.tolist())
        )
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, chunk_bytes), np.uint64)
        text_offsets = text_bounds[text_indices] + _MARGIN
        return cls(
            text_indices,
            digests,
            np.diff(chunk_bounds),
            starts - text_offsets,
            ends - text_offsets,
        )

    def runs(self, min_words: int) -> "Chunks":
        """Return the shortest runs of at least ``min_words`` words that start at each chunk or end each text.

        A run's digest is a polynomial hash of its chunk digests, computed in constant time from prefix sums.
        """
        word_offsets = lengths_to_bounds(self.words)
        text_ends = run_bounds(self.text)[1:]
        base = int(GOLDEN_GAMMA)
        run_starts = np.append(
            np.arange(len(self.text)),
            np.searchsorted(word_offsets, word_offsets[text_ends] - min_words, "right")
            - 1,
        )
        run_stops = np.append(
            np.searchsorted(word_offsets, word_offsets[:-1] + min_words), text_ends
        )
        text_indices = np.append(self.text, -1)
        sorted_keys = np.sort(
            ((run_starts << 32) + run_stops)[
                text_indices[run_starts] == text_indices[run_stops - 1]
            ]
        )
        run_starts, run_stops = np.divmod(
            sorted_keys[run_bounds(sorted_keys)[:-1]], 2**32
        )
        powers, inverse_powers = (
            np.full(len(self.text), factor, np.uint64).cumprod()
            for factor in (base, pow(base, -1, 2**64))
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), (self.digests * powers).cumsum()]
        )
        digests = (prefix_sums[run_stops] - prefix_sums[run_starts]) * inverse_powers[
            run_starts
        ]
        word_counts = word_offsets[run_stops] - word_offsets[run_starts]
        return Chunks(
            self.text[run_starts],
            digests,
            word_counts,
            self.starts[run_starts],
            self.ends[run_stops - 1],
        )


def _extract_runs(batch: pa.RecordBatch, min_words: int) -> Sequence:
    """Return each row's runs, split into first occurrences and duplicates within the same document."""
    runs = Chunks.of(batch["text"]).runs(min_words)
    is_first = np.zeros(len(runs.text), bool)
    is_first[
        np.unique(
            runs.digests + runs.text.astype(np.uint64) * GOLDEN_GAMMA, return_index=True
        )[1]
    ] = True
    fields = [
        runs.digests.view(np.int64),
        runs.starts.astype(np.int32),
        runs.ends.astype(np.int32),
    ]
    run_structs = pa.StructArray.from_arrays(fields, ["digest", "start", "end"])
    row_indices = np.arange(len(batch) + 1)
    list_columns = [
        to_list_column(
            run_structs.filter(mask), np.searchsorted(runs.text[mask], row_indices)
        )
        for mask in (is_first, ~is_first)
    ]
    return batch["row"], *list_columns


def _remove_runs(batch: pa.RecordBatch) -> Sequence:
    row_index = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["runs"]).fill_null(0)
    )
    # With starts and ends sorted independently, the text between an end and the next start is outside every run.
    starts, ends = (
        np.sort((row_index << 32) + offsets.to_numpy())
        for offsets in batch["runs"].flatten().flatten()
    )
    merged_bounds = run_bounds(np.cumsum(starts > np.roll(ends, 1)))
    span_offsets = (
        np.column_stack([starts[merged_bounds[:-1]], ends[merged_bounds[1:] - 1]])
        % 2**32
    )
    row_bounds = lengths_to_bounds(
        np.bincount(row_index[merged_bounds[:-1]], minlength=len(batch))
    )

    texts = batch["text"].to_pylist()
    for row_index in np.flatnonzero(np.diff(row_bounds)):
        content, row_span_offsets = texts[row_index].encode(), span_offsets[
            row_bounds[row_index] : row_bounds[row_index + 1]
        ].reshape(-1)
        segments = [
            content[start:end].decode()
            for start, end in itertools.pairwise([0, *row_span_offsets, len(content)])
        ]
        texts[row_index] = "".join(segments[::2])
        # Convert byte offsets to character offsets in place.
        row_span_offsets[:] = np.cumsum([len(segment) for segment in segments[:-1]])
    spans = to_list_column(
        pa.StructArray.from_arrays(list(span_offsets.T), ["start", "end"]), row_bounds
    )
    return (
        batch["doc_id"],
        segment_sums(span_offsets[:, 1] - span_offsets[:, 0], row_bounds),
        spans,
        texts,
    )
