"""Near-duplicate detection: MinHash LSH finds candidates, odd sketches filter them, and exact Jaccard verifies them.

1. Documents with identical shingle sets are collapsed into a single node.
2. Nodes are bucketed by band key.
3. Nodes in an oversized bucket are first compared with its most central node, the pivot. Those that match it are
   settled and need not be compared with each other, so a large cluster of near-identical copies takes linear time.
4. If a bucket is still oversized, the shingles unique to each node are counted. Nodes with many are isolated: no
   two of them can reach the threshold. Texts that only share a template therefore also take linear time.
5. The remaining pairs in each bucket are filtered by their odd sketches, in tiles of bounded size.
6. Each text in a surviving pair is shuffled to its tile once. Pairs are verified there, skipping any that are
   already connected, so each tile emits only a spanning forest.

Bucket sizes are not capped. Nodes left unresolved by steps 3 and 4 need quadratic work in step 5, evenly distributed.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.llm import minhash
from lossbook.llm.arrays import (
    batch_bounds,
    to_binary_column,
    lengths_to_bounds,
    flatten_binary_column,
    gather,
    to_list_column,
    flatten_list_column,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from lossbook.llm.tasks import (
    SLICE_BYTES,
    map_groups,
    map_texts,
    select_corpus_columns,
    unique_column_name,
)
from lossbook.operators.components import connected_components
from lossbook.operators.skew import skew_join
from lossbook.sources.workspace import materialize

# A node's load grows by one document per this many shingles, so blocks hold fewer texts when they are long.
_SHINGLES_PER_LOAD = 4096
_PAIRS_AT_ONCE = 1 << 15
_EDGES_PER_TASK = 1_000_000
# Open nodes are compared with the whole bucket; settled and isolated (_ALOOF) nodes only with nodes in other roles.
_ROLES = _OPEN, _SETTLED, _ALOOF = range(3)


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_docs: int = 256,
) -> DataFrame:
    """Cluster documents connected, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    Texts with no words never match. Rows with a null id are dropped. Rows with the same id are merged into one,
    with their largest set size and smallest component id. There are no false positives, and a pair exactly at the
    threshold is missed with a probability of about 1 in 100,000. Other columns are ignored, and empty input
    returns an empty result.

    Args:
        block_docs: Number of documents per side of a tile. Does not affect the result.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept`` (true for that id).
    """
    rule = _Rule(Fraction(threshold).limit_denominator(10_000), shingle_words)
    texts = select_corpus_columns(docs).where(F.col("doc_id").isNotNull())
    sketches = materialize(rule.sketch(texts))
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    ]
    by_digest = sketches.where(F.col("n_shingles") > 0).groupBy("digest")
    nodes = materialize(by_digest.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs))

    edges = materialize(_links(nodes, texts, rule, block_docs))
    components = connected_components(
        edges.coalesce(max(1, math.ceil(edges.count() / _EDGES_PER_TASK)))
    )
    clusters = nodes.join(components, F.col("doc_id") == F.col("node"), "left")
    clusters = clusters.select(
        "digest", F.coalesce("component", "doc_id").alias("component")
    )
    members = skew_join(
        sketches.select("doc_id", "n_shingles", "digest"),
        clusters,
        "digest",
        spread_by="doc_id",
    )
    component = F.min(F.coalesce("component", "doc_id"))
    result = members.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), component.alias("component_id")
    )
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, breaking ties by text. All columns are preserved."""
    kept_ids = (
        find_near_duplicates(docs, threshold, shingle_words)
        .where("kept")
        .select("doc_id")
    )
    rank_col = unique_column_name(docs, "number")
    window = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    ranked = docs.join(kept_ids, "doc_id", "left_semi").withColumn(
        rank_col, F.row_number().over(window)
    )
    return ranked.where(F.col(rank_col) == 1).to(docs.schema)


def _links(
    nodes: DataFrame, texts: DataFrame, rule: "_Rule", block_docs: int
) -> DataFrame:
    """Return verified ``(node, other)`` edges with the same connected components as the full similarity graph."""

    def count_blocks(load: Column) -> Column:
        return F.ceil(F.sum(load) / block_docs)

    load = 1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_LOAD)
    entries = nodes.select(
        "doc_id", load.alias("load"), F.posexplode("bands").alias("band", "bucket")
    )
    sizes = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), count_blocks(F.col("load")).alias("blocks")
    )
    candidates = materialize(
        skew_join(
            entries,
            sizes.where(F.col("size") > 1),
            "bucket",
            spread_by="doc_id",
            how="inner",
        )
    )
    texts = materialize(
        texts.join(
            candidates.select("doc_id").distinct(), "doc_id", "left_semi"
        ).distinct()
    )

    def find_tile_edges(members: DataFrame) -> DataFrame:
        with_sketches = members.join(
            nodes.select("doc_id", "bands", "sketch"), "doc_id"
        )
        return rule.confirm(rule.screen(_tiles(with_sketches)), texts)

    single_block = candidates.where(F.col("blocks") == 1).withColumns(
        {"role": F.lit(_OPEN), "blocks": F.lit([1, 0, 0])}
    )
    oversized = candidates.where(F.col("blocks") > 1)
    if oversized.isEmpty():
        return find_tile_edges(single_block)

    with_pivots = materialize(_with_pivots(oversized))
    pivot_edges = materialize(rule.confirm(_build_pivot_tiles(with_pivots), texts))
    linked = pivot_edges.toDF("doc_id", "pivot").withColumn("linked", F.lit(True))
    role = F.when(
        F.coalesce("linked", F.col("doc_id") == F.col("pivot")), _SETTLED
    ).otherwise(_OPEN)
    with_roles = materialize(
        with_pivots.join(linked, ["doc_id", "pivot"], "left")
        .withColumn("role", role)
        .drop("blocks")
    )
    with_roles = _mark_isolated_members(with_roles, nodes, texts, rule, block_docs)

    blocks_per_role = [
        count_blocks(F.when(F.col("role") == role, F.col("load")).otherwise(0))
        for role in _ROLES
    ]
    block_counts = with_roles.groupBy("bucket").agg(
        F.array(*blocks_per_role).alias("blocks")
    )
    blocks = F.col("blocks")
    has_pairs = (blocks[_OPEN] > 0) | ((blocks[_SETTLED] > 0) & (blocks[_ALOOF] > 0))
    remaining = skew_join(
        with_roles,
        block_counts.where(has_pairs),
        "bucket",
        spread_by="doc_id",
        how="inner",
    )
    return pivot_edges.unionByName(
        find_tile_edges(
            single_block.unionByName(remaining.select(single_block.columns))
        )
    )


def _with_pivots(oversized: DataFrame) -> DataFrame:
    """Add each bucket's ``pivot`` (the member with the most LSH collisions) and its total block count, ``reach``."""
    by_doc = Window.partitionBy("doc_id")
    rank = F.struct(
        F.sum("size").over(by_doc).alias("met"),
        F.sum("blocks").over(by_doc).alias("reach"),
        "doc_id",
    )
    top_ranked = (
        oversized.withColumn("rank", rank)
        .groupBy("bucket")
        .agg(F.max("rank").alias("rank"))
    )
    pivots = top_ranked.select(
        "bucket", F.col("rank.doc_id").alias("pivot"), "rank.reach"
    )
    return skew_join(oversized, pivots, "bucket", spread_by="doc_id")


def _mark_isolated_members(
    with_roles: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    rule: "_Rule",
    block_docs: int,
) -> DataFrame:
    """In buckets with multiple open blocks, mark isolated members and drop those that cannot match any other.

    A node with ``n`` shingles, ``u`` of them unique, shares at most ``n - u`` with another node. Their union
    contains all ``n`` plus the other node's unique shingles. A node is isolated if it cannot match a node with at
    least as many unique shingles. For any two isolated nodes, this bound applies to the one with fewer.
    """
    open_loads = (
        with_roles.where(F.col("role") == _OPEN)
        .groupBy("bucket")
        .agg(F.sum("load").alias("crowd"))
    )
    oversized = open_loads.where(F.col("crowd") > block_docs)
    if oversized.isEmpty():
        return with_roles

    flagged = skew_join(with_roles, oversized, "bucket", spread_by="doc_id")
    members = flagged.where(F.col("crowd").isNotNull()).select("doc_id").distinct()
    unique_counts = rule.own_shingles(texts.join(members, "doc_id", "left_semi"))
    with_counts = flagged.join(
        unique_counts.join(nodes.select("doc_id", "n_shingles"), "doc_id"),
        "doc_id",
        "left",
    )
    size = F.col("n_shingles")
    n_unique = F.when(
        F.col("crowd").isNotNull() & (F.col("role") == _OPEN), F.col("own")
    )
    role = F.when(~rule.links(size - n_unique, size + n_unique), _ALOOF).otherwise(
        F.col("role")
    )
    candidates = with_counts.where(
        n_unique.isNull() | rule.links(size - n_unique, size)
    )
    return materialize(candidates.withColumn("role", role).select(with_roles.columns))


def _build_pivot_tiles(with_pivots: DataFrame) -> DataFrame:
    """Build tiles that each pair one pivot with a block of nodes from its buckets."""
    tile = F.xxhash64("pivot", F.pmod(F.xxhash64("doc_id"), "reach")).alias("tile")
    endpoints = F.array(
        F.struct("doc_id", F.array("pivot").alias("partners")),
        F.struct(
            F.col("pivot").alias("doc_id"),
            F.array().cast("array<long>").alias("partners"),
        ),
    )
    return (
        with_pivots.where(F.col("doc_id") != F.col("pivot"))
        .select(tile, F.inline(endpoints))
        .distinct()
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket into ``blocks`` per role, and replicate them into a tile per block pair to compare."""
    role, blocks = F.col("role"), F.col("blocks")
    first_block = sum(
        F.when(role > prior_role, blocks[prior_role]).otherwise(0)
        for prior_role in _ROLES
    )
    block = first_block + F.pmod(F.xxhash64("doc_id", "band"), blocks[role])
    n_skipped = F.when(role == _OPEN, 0).otherwise(blocks[role])
    indices = F.sequence(
        F.lit(0), sum(blocks[role_id] for role_id in _ROLES) - n_skipped - 1
    )
    other_blocks = F.transform(
        indices, lambda i: F.when(i < first_block, i).otherwise(i + n_skipped)
    )
    replicated = members.select(
        "*", block.alias("block"), F.explode(other_blocks).alias("other")
    )
    tile = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    same_block = F.col("block") == F.col("other")
    return replicated.select(
        tile.alias("tile"),
        "block",
        same_block.alias("within"),
        "doc_id",
        "band",
        "bands",
        "sketch",
    )


@dataclass(frozen=True)
class _Rule:
    """The near-duplicate matching criteria and the pipeline stages that apply them."""

    threshold: Fraction
    shingle_words: int

    def links(
        self, intersection: Column | np.ndarray, union: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def own_shingles(self, texts: DataFrame) -> DataFrame:
        """Count the shingles unique to each text. Ids with no unique shingles or with multiple texts are omitted."""

        def extract_shingles(batch: pa.RecordBatch) -> Sequence:
            shingles, bounds = minhash.shingle_sets(batch["text"], self.shingle_words)
            return batch["doc_id"], to_list_column(shingles.view(np.int64), bounds)

        shingle_sets = map_texts(
            texts, extract_shingles, "doc_id long, shingles array<long>"
        )
        exploded = shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
        doc_freqs = exploded.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
        )
        unique_counts = (
            doc_freqs.where(F.col("holders") == 1)
            .groupBy("doc_id")
            .agg(F.count("*").alias("own"))
        )
        return unique_counts.join(
            texts.groupBy("doc_id").count().where(F.col("count") > 1),
            "doc_id",
            "left_anti",
        )

    def sketch(self, texts: DataFrame) -> DataFrame:
        """Compute each text's shingle count, shingle set digest, band keys and odd sketch."""
        schema = "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"
        return map_texts(texts, self._sketch, schema)

    def screen(self, tiles: DataFrame) -> DataFrame:
        """Return each tile's nodes in pairs that pass the sketch filter. Only one side lists a pair in ``partners``."""
        schema = "tile long, doc_id long, partners array<long>"
        return map_groups(
            tiles, ["tile"], self._screen, schema, order=["block", "doc_id"]
        )

    def confirm(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify nodes against their ``partners`` and return a spanning forest of the matches in each tile."""
        return map_groups(
            tiles.join(texts, "doc_id"),
            ["tile"],
            self._confirm,
            "node long, other long",
            ["doc_id"],
        )

    def _sketch(self, batch: pa.RecordBatch) -> Sequence:
        shingles, bounds = minhash.shingle_sets(batch["text"], self.shingle_words)
        samples = minhash.minhash_samples(shingles, bounds)

        def flatten_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1)

        return (
            batch["doc_id"],
            np.diff(bounds),
            to_binary_column(
                *flatten_rows(minhash.hash_shingle_sets(shingles, bounds))
            ),
            to_list_column(
                *flatten_rows(minhash.band_keys(samples, float(self.threshold)))
            ),
            to_binary_column(*flatten_rows(minhash.odd_sketches(samples))),
        )

    def _screen(self, rows: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Sequence]:
        tile, block, ids, band = (
            rows[name].to_numpy() for name in ("tile", "block", "doc_id", "band")
        )
        band_keys = flatten_list_column(rows["bands"])[0].reshape(len(rows), -1)
        sketches = (
            flatten_binary_column(rows["sketch"])[0].view("<u8").reshape(len(rows), -1)
        )
        tile_end, block_end = (
            np.repeat(offsets[1:], np.diff(offsets))
            for offsets in (bounds, run_bounds(tile, block))
        )
        first_partner = np.where(
            rows["within"].to_numpy(zero_copy_only=False),
            np.arange(len(rows)) + 1,
            block_end,
        )
        pair_counts = tile_end - first_partner
        min_similarity = minhash.estimate_lower_bound(float(self.threshold))

        candidate_pairs = []
        for start, stop in itertools.pairwise(
            batch_bounds(pair_counts, _PAIRS_AT_ONCE)
        ):
            counts = pair_counts[start:stop]
            pairs = np.array(
                [
                    np.repeat(np.arange(start, stop), counts),
                    concat_ranges(first_partner[start:stop], counts),
                ]
            )
            pairs = pairs[
                :, minhash.estimate_similarity(*sketches[pairs]) >= min_similarity
            ]
            # Deduplicate pairs that collide in several bands by keeping only the first matching band.
            candidate_pairs.append(
                pairs[:, np.equal(*band_keys[pairs]).argmax(axis=1) == band[pairs[0]]]
            )
        left, right = np.hstack(candidate_pairs)
        paired_rows = np.union1d(left, right)
        partners = to_list_column(
            ids[right],
            lengths_to_bounds(np.bincount(left, minlength=len(rows))[paired_rows]),
        )
        yield tile[paired_rows], ids[paired_rows], partners

    def _confirm(self, rows: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Sequence]:
        tile_bytes = segment_sums(pc.binary_length(rows["text"]).to_numpy(), bounds)
        for start, stop in itertools.pairwise(batch_bounds(tile_bytes, SLICE_BYTES)):
            tile_bounds = bounds[start : stop + 1]
            chunk = rows.slice(tile_bounds[0], tile_bounds[-1] - tile_bounds[0])
            edges = np.array(
                list(self._spanning_links(chunk, tile_bounds - tile_bounds[0])),
                np.int64,
            ).reshape(-1, 2)
            yield chunk["doc_id"].to_numpy()[edges.T]

    def _spanning_links(
        self, rows: pa.RecordBatch, tile_bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield row pairs whose exact Jaccard similarity meets the threshold, skipping those already connected."""
        shingles, bounds = minhash.shingle_sets(rows["text"], self.shingle_words)
        ids, sizes, (partners, partner_bounds) = (
            rows["doc_id"].to_numpy(),
            np.diff(bounds),
            flatten_list_column(rows["partners"]),
        )
        labels = np.arange(len(rows))
        for start, stop in itertools.pairwise(tile_bounds):
            for row in start + np.flatnonzero(
                np.diff(partner_bounds[start : stop + 1])
            ):
                partner_ids = partners[partner_bounds[row] : partner_bounds[row + 1]]
                candidates = start + np.flatnonzero(
                    _isin_sorted(ids[start:stop], partner_ids)
                    & (labels[start:stop] != labels[row])
                )
                if not len(candidates):
                    continue
                other_shingles, other_bounds = gather(shingles, bounds, candidates)
                intersection = segment_sums(
                    _isin_sorted(
                        other_shingles, shingles[bounds[row] : bounds[row + 1]]
                    ),
                    other_bounds,
                )
                union = np.maximum(sizes[row] + sizes[candidates] - intersection, 1)
                for other in candidates[self.links(intersection, union)]:
                    if labels[other] != labels[row]:
                        labels[start:stop][labels[start:stop] == labels[other]] = (
                            labels[row]
                        )
                        yield row, other


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
