"""Exact substring deduplication using suffix sorting over independent collections.

A single suffix array for the whole corpus would have to fit on one machine. However, two windows of ``min_bytes``
can only match if they share the same anchor: their minimizer, the substring with the smallest hash. Texts are
therefore split into overlapping segments, each covering the consecutive windows that share an anchor, and segments
are partitioned into collections by anchor. This misses no duplicates, and neither does dropping anchors that occur
only once or keeping only the first two copies of each segment.

Each collection's suffixes are sorted column by column; see :mod:`lossbook.llm.collection_bwt`. Each pass reads the
BWT and longest common prefix (LCP) arrays sequentially from shared storage, runs several rounds, and writes them
back, so an executor failure costs only one pass. The LCP arrays then identify the duplicate windows.

A hot anchor has too many distinct segments, for example at the end of a widely quoted passage. Its segments are
split into shorter runs of windows, which are keyed on a longer shared substring and processed recursively.
"""

import io
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    flatten_binary_column,
    deterministic_random,
    to_list_column,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from lossbook.llm.collection_bwt import MAX_STRING_LENGTH, SYMBOL_BYTES, Collection
from lossbook.llm.tasks import (
    map_batches,
    map_groups,
    map_texts,
    text_slices,
    select_corpus_columns,
    unique_column_name,
)
from lossbook.operators.skew import skew_join
from lossbook.sources.workspace import materialize, materialize_steps

COLLECTION_BYTES = 1 << 19

# Join keys: document id and content hash for texts, anchor hash and content hash for segments.
_TEXT = ("text_key", "text_digest")
_PIECE = ("key", "digest")
_SEGMENT_SCHEMA = "text_key long, text_digest long, start int, length int, anchor int, key long, digest long"
# Maximum windows per segment at each level of hot anchor splitting. Single-window segments cannot be skewed.
_SPLITS = (16, 1)
_WINDOW_BATCH_SIZE = 1 << 16
_SEGMENT_BATCH_SIZE = 2048
_BYTE_HASHES = deterministic_random(256, seed=12).astype(np.uint32)
_HASH_MULTIPLIER = 0x9E3779B1
# Each collection is one large row, so limit Parquet row groups to a few rows.
_COLLECTION_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
# Matches a partial UTF-8 character at the start or end of a byte string decoded as Latin-1.
_PARTIAL_UTF8_PATTERN = r"\A[\x80-\xBF]+|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = 400, rounds_per_pass: int = 32, crowd: int = 1024
) -> DataFrame:
    """Remove all occurrences, including the first, of every duplicate substring of at least ``min_bytes``.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same text and may overlap, but never cross
    document boundaries. Each input row produces one output row, even with null or duplicate ids, and identical rows
    count as duplicates of each other. Null text is treated as empty, other columns are ignored, and empty input
    produces empty output.

    Args:
        rounds_per_pass: Number of BWT columns to insert between checkpoints. Does not affect the result.
        crowd: Segment count above which an anchor is considered hot and is split. Does not affect the result.

    Returns:
        ``doc_id``, ``n_bytes``, the merged ``removed_spans`` (``start`` and exclusive ``end`` byte offsets) and
        the remaining bytes in ``kept``. A span may start or end inside a multibyte character.
    """
    docs_with_spans = _DuplicateSearch(min_bytes, rounds_per_pass, crowd).with_spans(
        select_corpus_columns(docs)
    )
    schema = "doc_id long, n_bytes long, removed_spans array<struct<start: long, end: long>>, kept binary"
    return map_texts(docs_with_spans, _remove_spans, schema)


def dedup_text_column(
    docs: DataFrame, min_bytes: int = 400, rounds_per_pass: int = 32, crowd: int = 1024
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`remove_duplicate_spans`, preserving all rows and other columns.

    Partially removed characters are dropped entirely, so the text stays valid UTF-8 and leftover bytes cannot form
    a new character. Null text stays null, fully duplicated text becomes empty, and empty input produces empty output.
    """
    temp_col = unique_column_name(docs, "row")
    packed_docs = docs.withColumn(
        temp_col, F.struct("*").withField("text", F.col("text").isNotNull())
    )
    docs_with_spans = _DuplicateSearch(min_bytes, rounds_per_pass, crowd).with_spans(
        select_corpus_columns(packed_docs, F.col(temp_col).alias("row"))
    )
    text = F.when(F.col("row.text"), _text_outside_spans(F.col("text"), F.col("spans")))
    return docs_with_spans.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")


def _text_outside_spans(content: Column, spans: Column) -> Column:
    def extract_gap(start: Column, end: Column) -> Column:
        return F.regexp_replace(
            F.decode(content.substr(start + 1, end - start), "ISO-8859-1"),
            _PARTIAL_UTF8_PATTERN,
            "",
        )

    # Overlapping spans produce a negative-length gap, which yields an empty string.
    starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    ends = F.array_append(F.sort_array(spans["start"]), F.length(content))
    remaining_bytes = F.encode(
        F.array_join(F.zip_with(starts, ends, extract_gap), ""), "ISO-8859-1"
    )
    return F.coalesce(remaining_bytes, content).cast("string")


def find_minimizers(
    content: np.ndarray, window_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return the start offset of each window's minimizer, the leftmost substring with the smallest hash.

    ``anchor_bytes`` must be a power of two. The rolling hash and the sliding minimum both double in width each step.
    """
    hashes, width = _BYTE_HASHES[content], 1
    while width < anchor_bytes:
        hashes = (
            hashes[:-width] * np.uint32(pow(_HASH_MULTIPLIER, width, 2**32))
            + hashes[width:]
        )
        width *= 2
    minima = (hashes.astype(np.uint64) << 32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window_bytes - anchor_bytes + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima.astype(np.uint32).astype(np.int64)


@dataclass(frozen=True)
class _DuplicateSearch:
    window: int
    rounds_per_pass: int
    crowd: int

    def __post_init__(self) -> None:
        if not 2 * SYMBOL_BYTES <= self.window <= MAX_STRING_LENGTH // 2:
            raise ValueError(
                f"min_bytes must lie between {2 * SYMBOL_BYTES} and {MAX_STRING_LENGTH // 2}"
            )

    def with_spans(self, docs: DataFrame) -> DataFrame:
        """Cast ``text`` to binary and add its duplicate ``spans``, or null if there are none."""
        keys = {
            "text_key": F.coalesce("doc_id", F.lit(0)),
            "text_digest": F.xxhash64("doc_id", "text"),
        }
        texts = docs.withColumns(
            {**keys, "text": F.make_valid_utf8("text").cast("binary")}
        )

        def group_spans_by_text() -> DataFrame:
            spans = self.repeated_spans(texts.select(*_TEXT, "text"))
            return spans.groupBy(*_TEXT).agg(
                F.collect_list(F.struct("start", "end")).alias("spans")
            )

        return texts.join(
            materialize_steps(docs.sparkSession, group_spans_by_text),
            list(_TEXT),
            "left",
        )

    def repeated_spans(self, texts: DataFrame, depth: int = 0) -> DataFrame:
        """Return the ``start`` and ``end`` of spans that together cover each text's duplicate windows."""
        segments = materialize(
            map_batches(
                texts, lambda batches: self._cut(batches, depth), _SEGMENT_SCHEMA
            )
        )
        candidates = materialize_steps(
            texts.sparkSession, lambda: self._entered(segments, texts, depth)
        )
        total_bytes, max_length, has_hot_keys = candidates.agg(
            F.sum("length"), F.max("length"), F.max("crowded")
        ).first()

        # For hot keys, only identical segments need to be colocated, so partition them by digest.
        segments_to_sort = candidates.where(~F.col("crowded") | (F.col("copies") > 1))
        partition_key = F.when(F.col("crowded"), F.col("digest")).otherwise(
            F.col("key")
        )
        partitioned = segments_to_sort.withColumn(
            "collection",
            F.pmod(
                partition_key, F.lit(math.ceil((total_bytes or 1) / COLLECTION_BYTES))
            ),
        )
        segment_spans = materialize_steps(
            texts.sparkSession,
            lambda: self._sort_suffixes(partitioned, max_length or 0),
        )
        if has_hot_keys:
            hot_segments = candidates.where(
                F.col("crowded") & (F.col("copy") == 1)
            ).select(*_PIECE, "anchor", "text")
            segment_spans = segment_spans.union(
                self.repeated_spans(
                    hot_segments.toDF(*_TEXT, "anchor", "text"), depth + 1
                )
            )
        matches = skew_join(
            segments.withColumnRenamed("start", "origin"),
            segment_spans,
            _PIECE,
            spread_by="text_key",
            how="inner",
        )
        return matches.select(
            *_TEXT,
            *[(F.col("origin") + F.col(name)).alias(name) for name in ("start", "end")],
        )

    def _cut(self, batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[Sequence]:
        """Split texts into segments. A segment's ``key`` hashes a substring shared by all copies of its windows."""
        key_bytes = (
            self.window + 1 - _SPLITS[depth - 1]
            if depth
            else 1 << ((self.window // 3).bit_length() - 1)
        )
        for batch in text_slices(batches):
            content, bounds = flatten_binary_column(batch["text"])
            for offset in range(0, len(content), _WINDOW_BATCH_SIZE):
                chunk = content[offset : offset + _WINDOW_BATCH_SIZE + self.window - 1]
                text_starts = bounds[:-1] - offset
                range_starts, range_ends = np.clip(
                    [text_starts, bounds[1:] - offset - self.window + 1],
                    0,
                    _WINDOW_BATCH_SIZE,
                )
                counts = np.maximum(range_ends - range_starts, 0)
                if not counts.any():
                    continue
                window_starts, row_idx = concat_ranges(range_starts, counts), np.repeat(
                    np.arange(len(batch)), counts
                )
                if depth:
                    anchor_starts = (text_starts + batch["anchor"].to_numpy())[row_idx]
                    key_starts = (
                        window_starts
                        + (anchor_starts - window_starts) % _SPLITS[depth - 1]
                    )
                else:
                    anchor_starts = key_starts = find_minimizers(
                        chunk, self.window, key_bytes
                    )[window_starts]
                runs = run_bounds(key_starts)
                run_starts = runs[:-1]
                ends = window_starts[runs[1:] - 1] + self.window
                starts, row_idx, chunk_bytes = (
                    window_starts[run_starts],
                    row_idx[run_starts],
                    chunk.tobytes(),
                )
                yield (
                    *[batch[name].take(row_idx) for name in _TEXT],
                    starts - text_starts[row_idx],
                    ends - starts,
                    anchor_starts[run_starts] - starts,
                    _hash_spans(
                        chunk_bytes,
                        key_starts[run_starts],
                        key_starts[run_starts] + key_bytes,
                        seed=0,
                    ),
                    _hash_spans(chunk_bytes, starts, ends, seed=1),
                )

    def _entered(self, segments: DataFrame, texts: DataFrame, depth: int) -> DataFrame:
        """Return the first two copies of each segment whose key occurs more than once, with their bytes in ``text``."""
        segment_window = Window.partitionBy(*_PIECE)
        ranked = segments.withColumn(
            "copy", F.row_number().over(segment_window.orderBy(*_TEXT, "start"))
        )
        first_copies = materialize(
            ranked.where(F.col("copy") <= 2).withColumn(
                "copies", F.count("*").over(segment_window)
            )
        )
        is_hot_key = (F.col("count") > self.crowd) & F.lit(depth < len(_SPLITS))
        duplicate_keys = (
            first_copies.groupBy("key")
            .count()
            .where(F.col("count") > 1)
            .select("key", is_hot_key.alias("crowded"))
        )
        candidates = skew_join(
            first_copies, duplicate_keys, "key", spread_by="digest", how="inner"
        )
        segment_schema = candidates.drop(*_TEXT).schema
        segments_by_text = materialize(
            candidates.groupBy(*_TEXT).agg(
                F.collect_list(F.struct(*segment_schema.names)).alias("pieces")
            )
        )
        return map_batches(
            texts.join(segments_by_text, list(_TEXT)),
            _extract_segments,
            f"{segment_schema.toNullable().toDDL()}, text binary",
        )

    def _sort_suffixes(self, partitioned: DataFrame, max_length: int) -> DataFrame:
        """Run all suffix sorting rounds on each collection and return the duplicate spans of each segment."""

        def run_first_pass(
            batch: pa.RecordBatch, bounds: np.ndarray
        ) -> Iterator[Sequence]:
            for start, stop in itertools.pairwise(bounds):
                segments, collection = _align_segments(batch.slice(start, stop - start))
                yield [
                    [
                        _serialize_collection(
                            segments, collection.extended(self.rounds_per_pass)
                        )
                    ]
                ]

        def load_and_extend(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[np.ndarray, Collection]]:
            for state in itertools.chain.from_iterable(
                batch["state"] for batch in batches
            ):
                segments, *arrays = np.load(io.BytesIO(state.as_py())).values()
                yield segments, Collection(*arrays).extended(self.rounds_per_pass)

        def run_next_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            return (
                [[_serialize_collection(*state)]] for state in load_and_extend(batches)
            )

        def run_last_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            return itertools.starmap(self._verdicts, load_and_extend(batches))

        checkpoint = materialize(
            map_groups(partitioned, ["collection"], run_first_pass, "state binary"),
            **_COLLECTION_WRITE_OPTIONS,
        )
        for _ in range(
            math.ceil((max_length // SYMBOL_BYTES + 2) / self.rounds_per_pass) - 2
        ):
            checkpoint = materialize(
                map_batches(checkpoint, run_next_pass, "state binary"),
                **_COLLECTION_WRITE_OPTIONS,
            )
        return map_batches(
            checkpoint, run_last_pass, "key long, digest long, start int, end int"
        )

    def _verdicts(self, segments: np.ndarray, collection: Collection) -> Sequence:
        key, digest, copy_number, offset, length = segments
        is_window_start = np.zeros(offset[-1] + length[-1], bool)
        is_window_start[concat_ranges(offset, length - self.window + 1)] = True
        duplicate_starts = collection.repeats(self.window, is_window_start)
        segment_idx = np.searchsorted(offset, duplicate_starts, "right") - 1
        # All windows in a segment overlap, so its duplicates merge into a single span.
        runs = run_bounds(segment_idx)
        segment_idx, starts, ends = (
            segment_idx[runs[:-1]],
            duplicate_starts[runs[:-1]],
            duplicate_starts[runs[1:] - 1] + self.window,
        )
        columns = (
            key[segment_idx],
            digest[segment_idx],
            starts - offset[segment_idx],
            ends - offset[segment_idx],
        )
        return [column[copy_number[segment_idx] == 1] for column in columns]


def _hash_spans(
    content: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    substrings = map(content.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, substrings, itertools.repeat(seed)), np.uint64
    ).view(np.int64)


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Explode the ``pieces`` column into one row per segment, with its fields and bytes."""
    for batch in text_slices(batches):
        (content, bounds), segments = (
            flatten_binary_column(batch["text"]),
            batch["pieces"].flatten(),
        )
        starts = (
            np.repeat(bounds[:-1], pc.list_value_length(batch["pieces"]))
            + segments.field("start").to_numpy()
        )
        for offset in range(0, len(segments), _SEGMENT_BATCH_SIZE):
            chunk = segments.slice(offset, _SEGMENT_BATCH_SIZE)
            lengths = chunk.field("length").to_numpy()
            byte_idx = concat_ranges(starts[offset : offset + len(chunk)], lengths)
            yield *chunk.flatten(), to_binary_column(
                content[byte_idx], lengths_to_bounds(lengths)
            )


def _align_segments(batch: pa.RecordBatch) -> tuple[np.ndarray, Collection]:
    """Pad segments to align anchors on symbol boundaries, so identical windows split into symbols the same way."""
    key, digest, copy_number, length, anchor = (
        batch[name].to_numpy() for name in (*_PIECE, "copy", "length", "anchor")
    )
    left_padding = -anchor % SYMBOL_BYTES
    bounds = lengths_to_bounds(
        left_padding + length + -(left_padding + length) % SYMBOL_BYTES
    )
    padded = np.zeros(bounds[-1], np.uint8)
    offset = bounds[:-1] + left_padding
    padded[concat_ranges(offset, length)] = flatten_binary_column(batch["text"])[0]
    return np.stack([key, digest, copy_number, offset, length]), Collection.of(
        padded, bounds
    )


def _serialize_collection(segments: np.ndarray, collection: Collection) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, segments, *collection)
    return buffer.getvalue()


def _remove_spans(batch: pa.RecordBatch) -> Sequence:
    (content, bounds), spans = (
        flatten_binary_column(batch["text"]),
        batch["spans"].flatten(),
    )
    row_idx = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["spans"]).fill_null(0)
    )
    # With starts and ends sorted independently, any gap between an end and the next start is outside all spans.
    starts, ends = (
        np.sort(bounds[row_idx] + offsets.to_numpy()) for offsets in spans.flatten()
    )
    runs = run_bounds(row_idx, np.cumsum(starts > np.roll(ends, 1)))
    row_idx, starts, ends = row_idx[runs[:-1]], starts[runs[:-1]], ends[runs[1:] - 1]
    span_bounds = lengths_to_bounds(np.bincount(row_idx, minlength=len(batch)))

    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(content)
    )
    remaining_bytes = content[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    merged_spans = pa.StructArray.from_arrays(
        [starts - bounds[row_idx], ends - bounds[row_idx]], ["start", "end"]
    )
    remaining_bounds = bounds - lengths_to_bounds(
        segment_sums(ends - starts, span_bounds)
    )
    return (
        batch["doc_id"],
        np.diff(bounds),
        to_list_column(merged_spans, span_bounds),
        to_binary_column(remaining_bytes, remaining_bounds),
    )
