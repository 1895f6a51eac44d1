"""Measure term frequency divergence between sources of the same language, and find each source's overused terms.

A group is a (language, source) pair. A term that occurs ``count`` times in a group has the smoothed integer rate

    p = 1 + floor(SCALE * (count + 1) / (N + V))

where ``V`` is the language's vocabulary size and ``N`` is the group's total term count. Language rates are defined
the same way. The divergence of rate ``p`` from rate ``q`` is ``floor((p - q)^2 / q)``. All arithmetic is exact.

A term's divergence from its language increases with its group count and decreases with its language count.
One term therefore dominates another if its group count is no lower, its language count is no higher and it sorts
first lexicographically: it ranks higher for any ``N`` and ``V``. Each partition retains only its k-skyband, the
terms dominated by fewer than ``k`` others. The skybands are merged, and only the remaining terms are scored and ranked.
"""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.values import integer_divide, sum_columns
from lossbook.llm.arrays import (
    Words,
    to_binary_column,
    flatten_binary_column,
    parent_indices,
    run_bounds,
)
from lossbook.llm.tasks import map_batches, map_groups, text_slices
from lossbook.operators.frames import union_all
from lossbook.operators.skew import skew_join
from lossbook.sources.workspace import materialize, materialize_steps

SCALE = 10**9
GROUP = ("lang", "source")

# Terms are runs of lowercased ASCII letters and non-ASCII characters. All other bytes map to spaces.
_TERM_BYTE_MAP = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower(),
    np.uint8,
)
_MAX_BUFFERED_COUNTS = 1 << 20
_TERM_BATCH_SIZE = 512
_SKYBANDS_PER_MERGE = 256
_COUNTS_PER_TILE = 1 << 16


def audit_sources(
    docs: DataFrame, top_terms: int = 200, least_docs: int = 3, block_sources: int = 64
) -> DataFrame:
    """For each language and source, rank the other sources and its own most overused terms by divergence.

    A null ``text``, ``lang`` or ``source`` is treated as an empty string. Each row is one document, with no
    deduplication or truncation. Other columns are ignored. Empty input produces empty output.

    Args:
        least_docs: Minimum document frequency for a term to be included in its language's vocabulary.
        block_sources: Approximate number of sources per side of a comparison tile. Does not affect the result.

    Returns:
        ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Ranks start at 1, ordered by descending
        value and then by the item's UTF-8 bytes. Part ``pair`` holds the divergence from every other source of the
        language, including those without terms, summed over the vocabulary. Part ``term`` holds the top ``top_terms``
        terms whose group rate exceeds their language rate, with their divergence from the language rate.
    """
    return _compute_audit(
        *_partial_counts_and_groups(docs), top_terms, least_docs, block_sources
    )


def term_counts(docs: DataFrame) -> DataFrame:
    """Return the occurrence ``count`` and document frequency (``docs``) per ``lang``, ``source`` and ``term``.

    Each group also gets a row with a null term. Rare terms are kept, since later documents may bring them up to
    the frequency threshold. Nulls and duplicates are handled as in :func:`audit_sources`.
    """
    partial_counts_df, groups_df = _partial_counts_and_groups(docs)
    return union_all(
        [
            partial_counts_df.groupBy(*GROUP, "term").agg(
                *sum_columns("count", "docs")
            ),
            groups_df,
        ]
    )


def audit_counts(
    counts_df: DataFrame,
    top_terms: int = 200,
    least_docs: int = 3,
    block_sources: int = 64,
) -> DataFrame:
    """Compute the :func:`audit_sources` result from the union of :func:`term_counts` outputs for a corpus's shards.

    This lets a growing corpus be audited without rereading it. Filter the counts to exclude a source from the audit.
    """
    is_term = F.col("term").isNotNull()
    return _compute_audit(
        counts_df.where(is_term),
        counts_df.where(~is_term).select(*GROUP),
        top_terms,
        least_docs,
        block_sources,
    )


def _partial_counts_and_groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return term counts pre-aggregated within each task, and all distinct groups, including those without terms."""
    texts_df = docs.select(
        *[
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in (*GROUP, "text")
        ]
    )
    partial_counts_df = map_batches(
        texts_df,
        _count_terms,
        "lang string, source string, term string, count long, docs long",
    )
    return partial_counts_df, texts_df.select(*GROUP).distinct()


def _compute_audit(
    partial_counts_df: DataFrame,
    group_keys_df: DataFrame,
    top_terms: int,
    least_docs: int,
    block_sources: int,
) -> DataFrame:
    def rank_items(part: str, scores_df: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
        )
        return scores_df.select(
            *GROUP, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
        )

    def build_rankings() -> DataFrame:
        counts_df = materialize(_filter_frequent_terms(partial_counts_df, least_docs))
        groups_df, languages_df = _totals(group_keys_df, counts_df)
        top_terms_df = rank_items(
            "term",
            _overused_term_divergence(_merge_skybands(counts_df, top_terms), groups_df),
        ).where(F.col("rank") <= top_terms)
        return materialize(top_terms_df).union(
            rank_items(
                "pair",
                _pairwise_source_divergence(
                    counts_df, groups_df, languages_df, block_sources
                ),
            )
        )

    return materialize_steps(partial_counts_df.sparkSession, build_rankings)


class Skyband:
    """Incremental k-skyband of one group: the terms dominated by fewer than ``k`` others.

    Terms must arrive in lexicographic order. Dominance is transitive, so only retained dominators need to be counted.
    """

    def __init__(self, k: int) -> None:
        self._k = k
        # Counts of the terms retained so far, sorted by ascending language count.
        self._counts = self._lang_counts = np.zeros(0, np.int64)

    def admit(self, counts: np.ndarray, lang_counts: np.ndarray) -> np.ndarray:
        """Add the qualifying terms of the next batch to the skyband and return their indices in the batch."""
        unique_counts, count_indices = np.unique(counts, return_inverse=True)
        dominator_prefix_sums = np.pad(
            self._counts >= unique_counts[:, None], [(0, 0), (1, 0)]
        ).cumsum(axis=1, dtype=np.int32)
        num_dominators = dominator_prefix_sums[
            count_indices, np.searchsorted(self._lang_counts, lang_counts, "right")
        ]

        candidates = np.flatnonzero(num_dominators < self._k)
        candidate_counts = counts[candidates]
        candidate_lang_counts = lang_counts[candidates]
        num_batch_dominators = np.triu(
            (candidate_counts[:, None] >= candidate_counts)
            & (candidate_lang_counts[:, None] <= candidate_lang_counts),
            1,
        ).sum(axis=0)
        retained = candidates[
            num_dominators[candidates] + num_batch_dominators < self._k
        ]

        merged_lang_counts = np.concatenate([self._lang_counts, lang_counts[retained]])
        order = np.argsort(merged_lang_counts, kind="stable")
        self._counts, self._lang_counts = (
            np.concatenate([self._counts, counts[retained]])[order],
            merged_lang_counts[order],
        )
        return retained


def rates(counts: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    """Compute smoothed rates. Long division in base 1000 avoids 64-bit overflow for counts in the trillions."""
    quotient, remainder = 0, counts + 1
    for _ in range(3):
        digits, remainder = np.divmod(1000 * remainder, denominators)
        quotient = 1000 * quotient + digits
    return 1 + quotient


def _filter_frequent_terms(partial_counts_df: DataFrame, least_docs: int) -> DataFrame:
    """Return the per-group ``count`` and ``lang_count`` of frequent terms, flagging one row per term as ``first``."""
    # The aggregation and the window share a single shuffle.
    group_counts_df = (
        partial_counts_df.repartition("term", "lang")
        .groupBy("term", *GROUP)
        .agg(*sum_columns("count", "docs"))
    )
    term_window = Window.partitionBy("term", "lang")
    term_stats = {
        "lang_count": F.sum("count").over(term_window),
        "docs": F.sum("docs").over(term_window),
        "first": F.col("source") == F.first("source").over(term_window),
    }
    return (
        group_counts_df.withColumns(term_stats)
        .where(F.col("docs") >= least_docs)
        .drop("docs")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Yield partial term and document frequencies, aggregating and flushing whenever the buffer fills."""

    def merge_counts(tables: list[pa.Table]) -> Iterator[Sequence]:
        grouped = pa.concat_tables(tables).group_by([*GROUP, "term"], use_threads=False)
        aggregated = grouped.aggregate([("count", "sum"), ("docs", "sum")])
        return (
            output_batch.columns
            for output_batch in aggregated.select(
                [*GROUP, "term", "count_sum", "docs_sum"]
            ).to_batches()
        )

    buffer = []
    for batch in text_slices(batches):
        buffer.append(_count_batch_terms(batch))
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _count_batch_terms(batch: pa.RecordBatch) -> pa.Table:
    content, bounds = flatten_binary_column(batch["text"])
    words = Words.of(
        to_binary_column(_TERM_BYTE_MAP[content], bounds).cast(pa.large_string())
    )
    # Number the documents in group order, so a single sort orders occurrences by term, group and document.
    group_ids = _group_ids(batch)
    group_order = np.argsort(group_ids)
    occurrence_keys = np.sort(
        words.codes.astype(np.int64) * len(batch)
        + np.argsort(group_order)[parent_indices(words.bounds)]
    )
    doc_bounds = run_bounds(occurrence_keys)
    term_ids, doc_indices = np.divmod(occurrence_keys[doc_bounds[:-1]], len(batch))
    group_bounds = run_bounds(term_ids, group_ids[group_order[doc_indices]])
    rows = group_order[doc_indices[group_bounds[:-1]]]
    terms = words.distinct.take(term_ids[group_bounds[:-1]])
    counts = {
        "term": terms.cast(pa.string()),
        "count": np.diff(doc_bounds[group_bounds]),
        "docs": np.diff(group_bounds),
    }
    return pa.table({name: batch[name].take(rows) for name in GROUP} | counts)


def _group_ids(batch: pa.RecordBatch) -> np.ndarray:
    lang_ids, source_ids = (
        batch[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in GROUP
    )
    return lang_ids * len(batch) + source_ids


def _totals(
    group_keys_df: DataFrame, counts_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each group with its group and language rate denominators, and each language with its totals."""
    aggregations = (
        F.sum("count").alias("size"),
        F.count_if("first").alias("terms"),
        F.count("*").alias("entries"),
    )
    all_groups_df = union_all(
        [counts_df.groupBy(*GROUP).agg(*aggregations), group_keys_df]
    ).fillna(0)
    groups_df = materialize(
        all_groups_df.groupBy(*GROUP).agg(*sum_columns("size", "terms", "entries"))
    )
    languages_df = groups_df.groupBy("lang").agg(
        *sum_columns("size", "terms", "entries"), F.count("*").alias("sources")
    )
    languages_df = materialize(
        languages_df.withColumn("number", F.monotonically_increasing_id())
    )
    joined_df = skew_join(
        groups_df.select(*GROUP, F.col("size").alias("own")),
        languages_df,
        "lang",
        spread_by="source",
    )
    denominators = {
        "denominator": F.col("own") + F.col("terms"),
        "lang_denominator": F.col("size") + F.col("terms"),
    }
    return joined_df.withColumns(denominators), languages_df


def _merge_skybands(counts_df: DataFrame, k: int) -> DataFrame:
    """Compute each group's skyband within each partition, then merge the results with a tree reduction."""
    schema = "branch int, lang string, source string, term string, count long, lang_count long"

    def filter_to_skybands(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        current_group, skyband = None, Skyband(k)
        for batch in filter(len, batches):
            count_matrix = np.stack(
                [batch[name].to_numpy() for name in ("count", "lang_count")]
            )
            retained = []
            for start, stop in itertools.pairwise(run_bounds(_group_ids(batch))):
                if (
                    group := [batch[name][start].as_py() for name in GROUP]
                ) != current_group:
                    current_group, skyband = group, Skyband(k)
                for offset in range(start, stop, _TERM_BATCH_SIZE):
                    retained.append(
                        offset
                        + skyband.admit(
                            *count_matrix[
                                :, offset : min(offset + _TERM_BATCH_SIZE, stop)
                            ]
                        )
                    )
            yield batch.take(np.concatenate(retained)).columns

    def prune_dominated_terms(rows: DataFrame) -> DataFrame:
        return map_batches(
            rows.sortWithinPartitions(F.xxhash64(*GROUP), *GROUP, "term"),
            filter_to_skybands,
            schema,
        )

    skybands_df = prune_dominated_terms(
        counts_df.select(
            F.spark_partition_id().alias("branch"),
            *GROUP,
            "term",
            "count",
            "lang_count",
        )
    )
    num_branches = int(counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        num_branches = math.ceil(num_branches / _SKYBANDS_PER_MERGE)
        skybands_df = prune_dominated_terms(
            skybands_df.withColumn(
                "branch", F.col("branch") % num_branches
            ).repartition("branch", *GROUP)
        )
        if num_branches == 1:
            return skybands_df


def _overused_term_divergence(terms_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Compute the divergence of terms whose group rate exceeds their language rate."""

    def compute_rate(count_col: str, denominator_col: str) -> Column:
        return 1 + integer_divide(
            (F.col(count_col) + 1).cast("decimal(19, 0)") * SCALE,
            F.col(denominator_col),
        )

    group_rate = compute_rate("count", "denominator")
    lang_rate = compute_rate("lang_count", "lang_denominator")
    overused_df = terms_df.join(groups_df, list(GROUP)).where(group_rate > lang_rate)
    divergence = integer_divide(
        (group_rate - lang_rate) * (group_rate - lang_rate), lang_rate
    )
    return overused_df.select(
        *GROUP, F.col("term").alias("item"), divergence.alias("value")
    )


def _pairwise_source_divergence(
    counts_df: DataFrame,
    groups_df: DataFrame,
    languages_df: DataFrame,
    block_sources: int,
) -> DataFrame:
    """Compute the divergence of each source from every other source of the same language.

    A tile covers two source blocks and one vocabulary slice. It receives their counts plus a null-term header row
    with each source's denominator, and returns one partial sum per pair. This avoids a row per (pair, term).
    """
    num_blocks = F.ceil(F.col("sources") / block_sources)
    num_slices = F.ceil(
        (F.col("entries") / num_blocks + F.col("terms") + 1) / _COUNTS_PER_TILE
    )

    def explode_range(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))

    entries_df = skew_join(counts_df, languages_df, "lang", spread_by="term")
    sliced_df = entries_df.withColumn("slice", F.pmod(F.xxhash64("term"), num_slices))
    headers_df = groups_df.withColumn(
        "slice", explode_range(num_slices)
    ).withColumnRenamed("denominator", "count")
    block_id = F.pmod(F.xxhash64("source"), num_blocks)
    replicated_df = union_all([sliced_df, headers_df]).withColumn(
        "other", explode_range(num_blocks)
    )
    header = F.struct("lang", "terms", block_id.alias("block"), "other")
    tiles_df = replicated_df.select(
        "number",
        (
            (F.least(block_id, "other") * num_blocks + F.greatest(block_id, "other"))
            * num_slices
            + F.col("slice")
        ).alias("tile"),
        "term",
        "source",
        "count",
        F.when(F.col("term").isNull(), header.withField("slice", F.col("slice"))).alias(
            "head"
        ),
    )

    def compare_tiles(rows: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Sequence]:
        return (
            _compare_tile(rows.slice(start, stop - start))
            for start, stop in itertools.pairwise(bounds)
        )

    partial_sums_df = map_groups(
        tiles_df,
        ["tile", "number"],
        compare_tiles,
        "lang string, source string, item string, value long",
    )
    return partial_sums_df.groupBy(*GROUP, "item").agg(*sum_columns("value"))


def _compare_tile(rows: pa.RecordBatch) -> Sequence:
    headers = rows.filter(rows["term"].is_null())
    entries = rows.filter(rows["term"].is_valid())
    lang, *numeric_fields = headers["head"].flatten()
    vocab_sizes, block_ids, other_block_ids, slice_ids = (
        column.to_numpy() for column in numeric_fields
    )
    source_indices = (
        pa.concat_arrays([headers["source"], entries["source"]])
        .dictionary_encode()
        .indices.to_numpy()[len(headers) :]
    )
    encoded_terms = entries["term"].dictionary_encode()
    denominators = np.maximum(headers["count"].to_numpy(), 1)
    # Rates are at least 1, so 0 is a sentinel for a term missing from a source. Such terms use ``unseen_rates``.
    rate_matrix = np.zeros((len(encoded_terms.dictionary), len(headers)), np.int32)
    unseen_rates = rates(0 * denominators, denominators)
    rate_matrix[encoded_terms.indices.to_numpy(), source_indices] = rates(
        entries["count"].to_numpy(), denominators[source_indices]
    )

    # The first slice adds a baseline treating every term as unseen by both sources. Observed terms then correct it.
    baseline = _divergence(unseen_rates[:, None], unseen_rates)
    divergences = baseline * (vocab_sizes[0] if slice_ids[0] == 0 else 0)
    for source_index in range(len(headers)):
        observed_terms = np.flatnonzero(rate_matrix[:, source_index])
        for offset in range(0, len(observed_terms), _TERM_BATCH_SIZE):
            batch_rates = rate_matrix[
                observed_terms[offset : offset + _TERM_BATCH_SIZE]
            ].astype(np.int64)
            source_rates = batch_rates[:, source_index, None]
            is_unseen = batch_rates == 0
            divergences[source_index] += (
                _divergence(
                    source_rates, np.where(is_unseen, unseen_rates, batch_rates)
                )
                - baseline[source_index]
            ).sum(axis=0)
            divergences[:, source_index] += (
                (_divergence(unseen_rates, source_rates) - baseline[:, source_index])
                * is_unseen
            ).sum(axis=0)
    left, right = np.nonzero(
        (other_block_ids[:, None] == block_ids) & ~np.eye(len(headers), dtype=bool)
    )
    return (
        lang.take(left),
        headers["source"].take(left),
        headers["source"].take(right),
        divergences[left, right],
    )


def _divergence(rate: np.ndarray, reference_rate: np.ndarray) -> np.ndarray:
    return np.square(rate - reference_rate) // reference_rate
