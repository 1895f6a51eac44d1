"""On-disk storage for a tokenized corpus, with one wavelet matrix per shard.

Each shard is a self-contained, Zstandard-compressed Parquet file with a single row of ``SHARD_SCHEMA``.
Its bit planes support document decoding, random token access, counting and occurrence lookups, so no
separate index is needed. Spark commits the files, so an executor failure cannot leave a partial shard.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossbook.llm.arrays import (
    batch_bounds,
    to_binary_column,
    lengths_to_bounds,
    to_list_column,
    run_bounds,
)
from lossbook.llm.tasks import map_batches, text_slices, select_corpus_columns
from lossbook.llm.tokenizing import encode
from lossbook.llm.wavelet import WaveletMatrix

# `part` is the `doc_id` range partition written by one task; `part_offset` is the shard's token offset within it.
SHARD_SCHEMA = """
    part int, part_offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>,
    alphabet array<long>, planes binary"""

_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Shard:
    """A loaded shard: its tokens, document ids and bounds, and the corpus position of its first token."""

    tokens: WaveletMatrix
    doc_ids: pa.Array
    bounds: np.ndarray
    start: int

    @classmethod
    def of(cls, row: pa.RecordBatch | pa.Table, start: int = 0) -> "Shard":
        """Load a shard from its row, for example as returned by ``pyarrow.parquet.read_table``."""
        alphabet, lengths = (
            row[name][0].values.to_numpy() for name in ("alphabet", "doc_lengths")
        )
        tokens = WaveletMatrix.from_bytes(
            alphabet, row["planes"][0].as_buffer(), row["n_tokens"][0].as_py()
        )
        return cls(tokens, row["doc_ids"][0].values, lengths_to_bounds(lengths), start)


@dataclass(frozen=True)
class TokenShards:
    """A directory of shards. Positions are zero-based token offsets into the whole corpus."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 1 << 22,
    ) -> "TokenShards":
        """Tokenize documents, append ``end_id`` to each, and write them to a new directory in ascending id order.

        Every row is written: null ids sort first, and duplicate ids are ordered by text. Documents are never
        split, so a shard may exceed ``shard_tokens`` by up to the length of its last document. The tokenizer file
        must exist at ``tokenizer_path`` on every executor. Other columns are ignored; empty input produces no shards.
        """
        sorted_docs = (
            select_corpus_columns(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            offset = 0
            runs = _encode_shard_runs(batches, tokenizer_path, end_id, shard_tokens)
            for (partition_id, _), shard_runs in itertools.groupby(
                runs, key=lambda run: run[0]
            ):
                _, doc_ids, lengths, token_ids = zip(*shard_runs)
                tokens = WaveletMatrix.build(np.concatenate(token_ids))
                arrays = (
                    pa.concat_arrays(doc_ids),
                    np.concatenate(lengths),
                    tokens.alphabet.astype(np.int64),
                )
                list_columns = [
                    to_list_column(values, [0, len(values)]) for values in arrays
                ]
                yield [partition_id], [offset], [tokens.length], *list_columns, [
                    tokens.to_bytes()
                ]
                offset += tokens.length

        shards = map_batches(
            sorted_docs.withColumn("part", F.spark_partition_id()),
            build_shards,
            SHARD_SCHEMA,
        )
        write_options = {
            "compression": "zstd",
            "maxRecordsPerFile": "1",
            "parquet.enable.dictionary": "false",
        }
        shards.write.options(**write_options).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

        def read_documents(shard: Shard) -> Iterator[Sequence]:
            token_ids = shard.tokens.decode()
            lengths = np.diff(shard.bounds)
            for start, stop in itertools.pairwise(
                batch_bounds(lengths, _TOKENS_PER_BATCH)
            ):
                bounds = shard.bounds[start : stop + 1]
                packed_ids = to_binary_column(
                    token_ids[bounds[0] : bounds[-1]], bounds - bounds[0]
                )
                yield shard.doc_ids[start:stop], shard.start + bounds[:-1], lengths[
                    start:stop
                ], packed_ids

        return self._map(
            read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, stop)``, decoding only that range."""

        def read_tokens(shard: Shard) -> Iterator[Sequence]:
            positions = np.arange(
                max(start, shard.start), min(stop, shard.start + shard.tokens.length)
            )
            yield positions, shard.tokens.access(positions - shard.start)

        overlaps_range = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        return self._map(read_tokens, "position long, token long", overlaps_range)

    def counts(self, tokens: Iterable[int]) -> DataFrame:
        """Count the ``occurrences`` of each given ``token``."""
        unique_tokens = sorted(set(tokens))

        def count_tokens(shard: Shard) -> Iterator[Sequence]:
            yield unique_tokens, [shard.tokens.count(token) for token in unique_tokens]

        shard_counts = self._map(count_tokens, "token long, occurrences long")
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and its ``offset`` within that document."""

        def find_occurrences(shard: Shard) -> Iterator[Sequence]:
            positions = shard.tokens.find(token)
            doc_idx = np.searchsorted(shard.bounds, positions, "right") - 1
            yield shard.start + positions, shard.doc_ids.take(
                doc_idx
            ), positions - shard.bounds[doc_idx]

        return self._map(find_occurrences, "position long, doc_id long, offset long")

    def _map(
        self,
        func: Callable[[Shard], Iterator[Sequence]],
        schema: str,
        predicate: Column | None = None,
    ) -> DataFrame:
        raw_shards = self.spark.read.schema(SHARD_SCHEMA).parquet(self.path)
        partition_sizes = raw_shards.groupBy("part").agg(
            F.sum("n_tokens").alias("size")
        )
        preceding_tokens = F.sum("size").over(Window.orderBy("part")) - F.col("size")
        # Small enough to broadcast: one row per shuffle partition of the job that wrote the shards.
        partition_starts = F.broadcast(
            partition_sizes.select("part", preceding_tokens.alias("start"))
        )
        shards = raw_shards.join(partition_starts, "part").withColumn(
            "start", F.col("start") + F.col("part_offset")
        )

        def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            for batch in batches:
                for row_idx, start in enumerate(batch["start"].to_pylist()):
                    yield from func(Shard.of(batch.slice(row_idx, 1), start))

        return map_batches(
            shards if predicate is None else shards.where(predicate),
            process_shards,
            schema,
        )


def _encode_shard_runs(
    batches: Iterator[pa.RecordBatch],
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple]:
    """Tokenize documents and yield runs of those that start in the same shard.

    Each run is ``((partition_id, shard_idx), doc_ids, doc_lengths, token_ids)``.
    """
    token_offset = 0
    for batch in text_slices(batches):
        token_ids, bounds = encode(batch["text"], tokenizer_path, end_id)
        shard_idx = (token_offset + bounds[:-1]) // shard_tokens
        for start, stop in itertools.pairwise(run_bounds(shard_idx)):
            shard_key = (batch["part"][0].as_py(), shard_idx[start])
            doc_bounds = bounds[start : stop + 1]
            yield shard_key, batch["doc_id"].take(np.arange(start, stop)), np.diff(
                doc_bounds
            ), token_ids[doc_bounds[0] : doc_bounds[-1]]
        token_offset += len(token_ids)
