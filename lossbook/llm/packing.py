"""Pack documents into training sequences using large-item matching and best-fit decreasing.

A sequence holds at most two pieces longer than a third of its capacity. These large pieces are paired by greedy
matching. The smaller pieces are then placed, longest first, in the smallest gap that fits them.
"""

import bisect
import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    concat_ranges,
    run_bounds,
)
from lossbook.llm.tasks import (
    map_batches,
    map_groups,
    map_texts,
    text_slices,
    select_corpus_columns,
    unique_column_name,
)
from lossbook.llm.tokenizing import encode
from lossbook.operators.frames import create_small_df
from lossbook.sources.workspace import materialize

SEQUENCE_CAPACITY = 4096

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Low bits of a sequence id, below its pool's storage position. A 2 GB text fills at most 2**19 sequences.
_POOL_BITS = 24


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize documents and split those longer than ``capacity`` into full-length pieces and a remainder.

    Every row produces at least one piece, including duplicates and rows with a null id. A null or empty text
    produces only ``end_id``. Other columns are ignored, and empty input returns an empty result. The tokenizer file
    must exist at ``tokenizer_path`` on every executor.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``, as
        little-endian unsigned 32-bit integers.
    """
    return map_texts(
        select_corpus_columns(docs),
        lambda batch: _cut(batch, tokenizer_path, end_id, capacity).columns,
        _PIECES_SCHEMA,
    )


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, pieces_per_pool: int = 16_384
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0, in no particular order.

    Pieces are hash-partitioned into pools, which are packed in parallel. Each pool has the same length distribution
    as the corpus, so partitioning wastes about half a sequence per pool. Ties in length are broken by id. Empty
    input returns an empty result.

    Args:
        pieces: Rows with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are
            passed through; existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    row_id_col = unique_column_name(pieces, "serial")
    pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )

    def pack_pools(rows: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Sequence]:
        for start, stop in itertools.pairwise(bounds):
            pool_rows = rows.slice(start, stop - start)
            sequence, offset = place(pool_rows["length"].to_numpy(), capacity)
            yield pool_rows[row_id_col], (
                pool_rows["pool"].to_numpy() << 32
            ) + sequence, offset

    n_pools = max(1, math.ceil(pieces.count() / pieces_per_pool))
    pool_id = F.pmod(
        F.xxhash64(F.coalesce("doc_id", row_id_col), "piece", "length"), F.lit(n_pools)
    )
    # Send only keys and lengths to the Python workers, then join the placements back to the other columns.
    pooled = pieces.select(
        pool_id.alias("pool"), row_id_col, "doc_id", "piece", "length"
    )
    schema = f"{row_id_col} long, sequence_id long, offset long"
    return pieces.join(
        map_groups(pooled, ["pool"], pack_pools, schema, ["doc_id", "piece"]),
        row_id_col,
    ).drop(row_id_col)


def pack_in_order(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    pool_tokens: int = 1 << 19,
) -> DataFrame:
    """Tokenize and pack documents so that ascending sequence ids follow storage order.

    A pool is a run of consecutive documents from one file, ending with the one that reaches ``pool_tokens``. Its
    sequences are numbered by mean token position, and tokens never cross pools. Each pool is packed by the task that
    reads it, so neither texts nor token ids are shuffled. Input not backed by a Parquet table is materialized first.

    Returns:
        The rows of :func:`tokenize_and_split`, with ``sequence_id`` and ``offset`` as in :func:`pack`.
    """

    def assign_pools(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        pool_id = None
        current_split = None
        token_count = 0
        for batch in text_slices(batches):
            pieces = _cut(batch, tokenizer_path, end_id, capacity)
            pool_ids = []
            doc_bounds = np.append(
                np.flatnonzero(pieces["piece"].to_numpy() == 0), len(pieces)
            )
            doc_sizes = np.diff(
                lengths_to_bounds(pieces["length"].to_numpy())[doc_bounds]
            ).tolist()
            for position, split, size in zip(
                batch["position"].to_pylist(), batch["split"].to_pylist(), doc_sizes
            ):
                if split != current_split or token_count >= pool_tokens:
                    pool_id = position
                    current_split = split
                    token_count = 0
                pool_ids.append(pool_id)
                token_count += size
            for start, stop in itertools.pairwise(run_bounds(np.array(pool_ids))):
                yield pool_ids[start], pieces.slice(
                    doc_bounds[start], doc_bounds[stop] - doc_bounds[start]
                )

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for pool_id, chunks in itertools.groupby(
            assign_pools(batches), key=lambda item: item[0]
        ):
            pieces = pa.concat_batches([chunk for _, chunk in chunks])
            lengths = pieces["length"].to_numpy()
            sequence, offset = place(lengths, capacity)
            if sequence.max() >> _POOL_BITS:
                raise ValueError(
                    f"A pool has over 2**{_POOL_BITS} sequences; raise capacity or lower pool_tokens"
                )
            mean_positions = np.bincount(
                sequence, lengths * (lengths.cumsum() - lengths / 2)
            ) / np.bincount(sequence, lengths)
            ranks = np.argsort(np.argsort(mean_positions, kind="stable"))
            yield *pieces.columns, (pool_id << _POOL_BITS) + ranks[sequence], offset

    return map_batches(
        _add_storage_position(docs),
        pack_pools,
        f"{_PIECES_SCHEMA}, sequence_id long, offset long",
    )


def _cut(
    batch: pa.RecordBatch, tokenizer_path: str, end_id: int, capacity: int
) -> pa.RecordBatch:
    ids, bounds = encode(batch["text"], tokenizer_path, end_id)
    counts = -(-np.diff(bounds) // capacity)
    row = np.repeat(np.arange(len(batch)), counts)
    piece = concat_ranges(np.zeros_like(counts), counts)
    piece_bounds = np.append(bounds[row] + piece * capacity, len(ids))
    position_cols = {
        "doc_id": batch["doc_id"].take(row),
        "piece": piece,
        "start": piece * capacity,
    }
    return pa.record_batch(
        {
            **position_cols,
            "length": np.diff(piece_bounds),
            "ids": to_binary_column(ids, piece_bounds),
        }
    )


def _add_storage_position(docs: DataFrame) -> DataFrame:
    """Return each text with its row ``position`` across all files and the file ``split`` that contains it."""
    try:
        metadata = docs.metadataColumn("_metadata")
        texts = select_corpus_columns(
            docs,
            *[
                metadata[name].alias(name)
                for name in ("file_path", "file_block_start", "row_index")
            ],
        )
    except AnalysisException:
        return _add_storage_position(materialize(select_corpus_columns(docs)))
    # Collects only one row per file, comparable in size to Spark's own file listing.
    row_counts = sorted(
        texts.groupBy("file_path").agg(F.max("row_index") + 1).collect()
    )
    rows_before = zip(
        [path for path, _ in row_counts],
        itertools.accumulate([count for _, count in row_counts], initial=0),
    )
    file_offsets = F.broadcast(
        create_small_df(
            docs.sparkSession, rows_before, "file_path string, rows_before long"
        )
    )
    return texts.join(file_offsets, "file_path").select(
        "doc_id",
        "text",
        (F.col("rows_before") + F.col("row_index")).alias("position"),
        F.array("rows_before", "file_block_start").alias("split"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with its ``ids`` and piece start ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["offset"].alias("offsets")
    )


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack one pool and return the sequence index and offset of each piece."""
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Piece lengths must lie between 1 and {capacity}")
    order = np.argsort(-lengths, kind="stable")
    lengths_desc = lengths[order].tolist()
    n_large = int(np.count_nonzero(3 * lengths > capacity))
    placements, used_tokens = _pair_large_pieces(lengths_desc[:n_large], capacity)
    placements += _best_fit_small_pieces(lengths_desc[n_large:], used_tokens, capacity)
    result = np.empty((2, len(lengths)), np.int64)
    result[:, order] = np.reshape(placements, (-1, 2)).T
    return result[0], result[1]


def _pair_large_pieces(
    lengths_desc: list[int], capacity: int
) -> tuple[list[tuple[int, int]], list[int]]:
    """Pair each piece with the longest unpaired one that fits. Return the placements and tokens used per sequence."""
    placements, used_tokens, unpaired = [], [], []
    for length in lengths_desc:
        # Lengths are descending, so appending keeps the unpaired list sorted by free space.
        match_idx = bisect.bisect_left(unpaired, (length, 0))
        if match_idx < len(unpaired):
            _, sequence = unpaired.pop(match_idx)
        else:
            sequence = len(used_tokens)
            used_tokens.append(0)
            unpaired.append((capacity - length, sequence))
        placements.append((sequence, used_tokens[sequence]))
        used_tokens[sequence] += length
    return placements, used_tokens


def _best_fit_small_pieces(
    lengths_desc: list[int], used_tokens: list[int], capacity: int
) -> list[tuple[int, int]]:
    """Place each piece in the smallest gap that fits it, or start a new sequence if none does."""
    gaps = sorted(
        (capacity - used, sequence) for sequence, used in enumerate(used_tokens)
    )
    new_sequence_ids = itertools.count(len(used_tokens))
    placements = []
    for length in lengths_desc:
        gap_idx = bisect.bisect_left(gaps, (length, 0))
        free_space, sequence = (
            gaps.pop(gap_idx)
            if gap_idx < len(gaps)
            else (capacity, next(new_sequence_ids))
        )
        placements.append((sequence, capacity - free_space))
        if free_space > length:
            bisect.insort(gaps, (free_space - length, sequence))
    return placements
