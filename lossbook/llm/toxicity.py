"""Toxicity scoring for texts, after normalizing leetspeak, spacing and repetition.

A single insult makes a text toxic regardless of its length, so the classifier is a noisy-OR: each feature in the
deobfuscated text has an independent probability of making it toxic, and ``n`` occurrences count as ``1 + ln(n)``
trials (sublinear term frequency, TF). Features are whole words, word prefixes and character 5-grams. They are
learned from labels rather than taken from a word list.

Long texts get the maximum score over their windows, so scattered weak features cannot add up to a toxic score.
"""

import functools
import math
from collections.abc import Sequence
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
    flatten_list_column,
    mix64,
    parent_indices,
    concat_ranges,
)
from lossbook.llm.deobfuscation import DECODING_BATCH_BYTES, CharacterModel, Restored
from lossbook.llm.letters import BLANK, ngram_hashes
from lossbook.llm.tasks import map_texts, select_corpus_columns, with_text_columns
from lossbook.sources.workspace import materialize

WINDOW_WORDS = 1024

_NGRAM_LENGTH = 5
# Minimum count and fraction of toxic texts a feature must cover beyond those covered by any single stronger feature.
_MIN_SUPPORT = 3
_MIN_SUPPORT_FRACTION = 0.003
# Minimum log-likelihood ratio (natural log) of a feature's toxic rate against the base rate.
_MIN_EVIDENCE = 8.0
_EM_STEPS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity classifier.

    Attributes:
        characters: Character model used for deobfuscation.
        cues: Hashes of the selected features.
        chances: Probability that each feature makes a text toxic.
        leak: Probability that a text with no matching features is toxic.
    """

    characters: CharacterModel
    cues: np.ndarray
    chances: np.ndarray
    leak: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
    ) -> "ToxicityModel":
        """Fit the character model on all texts, and the classifier on up to ``sample_size`` labelled ones.

        Labelled texts are sampled by hash. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored,
        and conflicting labels resolve to 1. Without toxic examples, no features are selected and every text gets the
        same low score.
        """
        char_model = CharacterModel.fit(docs)
        sampled_labels = _sample_labels(labels, sample_size)
        # Deduplicate texts so that rare words in a repeated text are not selected as features.
        sample = materialize(
            select_corpus_columns(docs)
            .join(F.broadcast(sampled_labels), "doc_id")
            .select("text", "toxic")
            .distinct()
        )
        class_counts = dict(sample.groupBy("toxic").count().collect())
        n_toxic = class_counts.get(True, 0)
        n_clean = class_counts.get(False, 0)
        support = max(_MIN_SUPPORT, math.ceil(_MIN_SUPPORT_FRACTION * n_toxic))

        broadcast_char_model = docs.sparkSession.sparkContext.broadcast(char_model)
        candidates, total_tf = _select_candidate_features(
            sample,
            broadcast_char_model,
            (n_toxic + 0.5) / (n_toxic + n_clean + 1),
            support,
        )
        matches = _match_candidate_features(
            sample.where("toxic"), broadcast_char_model, candidates
        )
        is_selected = _non_redundant_features(matches, total_tf, support)
        probabilities, leak = _fit_noisy_or(
            matches.only(is_selected), total_tf[is_selected], n_toxic, n_toxic + n_clean
        )
        return cls(char_model, candidates[is_selected], probabilities, leak)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability over evenly sized windows of up to ``WINDOW_WORDS``."""
        restored = Restored.of(texts, self.characters)
        windows, first_window_idx = _split_into_windows(restored.spans)
        matches = _Held.of(restored._replace(spans=windows), self.cues)
        log_prob_clean = np.bincount(
            matches.text,
            matches.tries * np.log1p(-self.chances)[matches.cue],
            len(windows.bounds) - 1,
        )
        return -np.expm1(
            np.minimum.reduceat(log_prob_clean, first_window_idx)
            + math.log1p(-self.leak)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5), using only ``text``.

        Existing columns with those names are replaced; all rows and other columns are preserved. Empty input produces
        empty output. Null or empty text gets the leak probability, and long text gets its maximum window score.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        scored_docs = with_text_columns(
            docs,
            lambda texts: [broadcast_model.value.scores(texts)],
            "score double",
            DECODING_BATCH_BYTES,
        )
        return scored_docs.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample the ``toxic`` labels of up to ``sample_size`` documents, sorting only about twice that many rows."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("toxic")
    )
    sample_hash = F.pmod(F.xxhash64("doc_id"), F.lit(2**52))
    return (
        deduped_labels.where(
            sample_hash < 2**52 * 2 * sample_size / max(deduped_labels.count(), 1)
        )
        .orderBy(sample_hash)
        .limit(sample_size)
    )


def _hash_features(restored: Restored) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the word prefix ending at each position and the n-gram starting there, with a validity mask."""
    code_points = restored.points
    starts, ends = (np.flatnonzero(np.diff(code_points == BLANK)) + 1).reshape(-1, 2).T
    # A prefix that includes the trailing space represents the whole word.
    lengths = ends - starts + 1
    positions = concat_ranges(starts, lengths)
    prefix_lengths = concat_ranges(np.ones_like(starts), lengths)
    char_hashes = mix64(
        code_points[positions] + GOLDEN_GAMMA * prefix_lengths.astype(np.uint64)
    )
    cumulative_hashes = char_hashes.cumsum()
    prefix_hashes = np.zeros(len(code_points), np.uint64)
    prefix_hashes[positions] = (
        cumulative_hashes
        - np.repeat((cumulative_hashes - char_hashes)[prefix_lengths == 1], lengths)
    ) * (prefix_lengths >= 3)
    hashes, is_valid = zip(
        (prefix_hashes, prefix_hashes != 0), *ngram_hashes(code_points, [_NGRAM_LENGTH])
    )
    return np.column_stack(hashes).view(np.int64), np.column_stack(is_valid)


class _Held(NamedTuple):
    """Sparse text-by-feature matrix in coordinate (COO) format, with one entry per distinct pair.

    Attributes:
        text: Text index of each entry.
        cue: Feature index of each entry.
        tries: Sublinear term frequency of each entry.
        hashes: Hash of each feature.
    """

    text: np.ndarray
    cue: np.ndarray
    tries: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, restored: Restored, vocabulary: np.ndarray | None = None) -> "_Held":
        """Build the matrix for the feature hashes in ``vocabulary``, or for all features if it is omitted."""
        hashes, is_valid = _hash_features(restored)
        valid_hashes = pa.array(hashes[is_valid])
        span_idx = parent_indices(restored.bounds)[np.nonzero(is_valid)[0]]
        vocabulary = (
            valid_hashes.unique().to_numpy() if vocabulary is None else vocabulary
        )
        vocab_idx = (
            pc.index_in(valid_hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        matches_per_span = np.bincount(
            span_idx[vocab_idx >= 0], minlength=len(restored.bounds) - 1
        )

        matched_positions = np.flatnonzero(matches_per_span[restored.spans.codes])
        feature_idx, bounds = gather(
            vocab_idx[vocab_idx >= 0],
            lengths_to_bounds(matches_per_span),
            restored.spans.codes[matched_positions],
        )
        text_idx = np.repeat(
            np.searchsorted(restored.spans.bounds, matched_positions, "right") - 1,
            np.diff(bounds),
        )
        pairs, counts = np.unique((text_idx << 32) | feature_idx, return_counts=True)
        return cls(pairs >> 32, pairs & 0xFFFFFFFF, 1 + np.log(counts), vocabulary)

    def only(self, feature_mask: np.ndarray) -> "_Held":
        """Filter the matrix to the features in ``feature_mask`` and reindex them."""
        entry_mask = feature_mask[self.cue]
        return _Held(
            self.text[entry_mask],
            (np.cumsum(feature_mask) - 1)[self.cue[entry_mask]],
            self.tries[entry_mask],
            self.hashes[feature_mask],
        )


def _split_into_windows(spans: Words) -> tuple[Words, np.ndarray]:
    """Return the texts split into windows, and each text's first window index. An empty text gets one empty window."""
    lengths = np.diff(spans.bounds)
    window_counts = np.maximum(-(-lengths // WINDOW_WORDS), 1)
    text_idx = np.repeat(np.arange(len(lengths)), window_counts)
    starts = (
        spans.bounds[text_idx]
        + concat_ranges(0 * window_counts, window_counts)
        * lengths[text_idx]
        // window_counts[text_idx]
    )
    return (
        spans._replace(bounds=np.append(starts, spans.bounds[-1])),
        lengths_to_bounds(window_counts)[:-1],
    )


def _select_candidate_features(
    sample: DataFrame, broadcast_char_model, base_rate: float, support: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features strongly associated with toxicity, strongest first, and their total TF in the sample."""

    def count_features(batch: pa.RecordBatch) -> Sequence:
        matches = _Held.of(Restored.of(batch["text"], broadcast_char_model.value))
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[matches.text]
        sum_by_feature = functools.partial(
            np.bincount, matches.cue, minlength=len(matches.hashes)
        )
        return (
            matches.hashes,
            sum_by_feature(matches.tries),
            sum_by_feature(matches.tries * is_toxic),
            sum_by_feature(is_toxic),
        )

    counts = map_texts(
        sample,
        count_features,
        "feature long, tries double, toxic double, texts double",
        DECODING_BATCH_BYTES,
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    totals = counts.groupBy("feature").agg(
        *[F.round(F.sum(name), 6).alias(name) for name in counts.columns[1:]]
    )
    total_tf = F.col("tries")
    toxic_tf = F.col("toxic")
    clean_tf = F.col("tries") - F.col("toxic")
    log_likelihood_ratio = toxic_tf * F.log(
        toxic_tf / total_tf / base_rate
    ) + clean_tf * F.log((clean_tf + 1e-9) / total_tf / (1 - base_rate))
    toxic_features = totals.where(
        (F.col("texts") >= support) & (toxic_tf > total_tf * (1 + base_rate) / 2)
    )
    candidates = toxic_features.withColumn("evidence", log_likelihood_ratio).where(
        F.col("evidence") >= _MIN_EVIDENCE
    )
    table = candidates.toArrow().sort_by(
        [("evidence", "descending"), ("feature", "ascending")]
    )
    return table["feature"].to_numpy(), table["tries"].to_numpy()


def _match_candidate_features(
    texts: DataFrame, broadcast_char_model, candidates: np.ndarray
) -> _Held:
    """Find the candidate features in each sampled text, ordering the texts by hash for determinism."""

    def match_features(batch: pa.RecordBatch) -> Sequence:
        matches = _Held.of(
            Restored.of(batch["text"], broadcast_char_model.value), candidates
        )
        bounds = np.searchsorted(matches.text, np.arange(len(batch) + 1))
        return (
            batch["draw"],
            to_list_column(matches.cue.astype(np.int32), bounds),
            to_list_column(matches.tries, bounds),
        )

    hashed_texts = texts.withColumn("draw", F.xxhash64("text"))
    schema = "draw long, cues array<int>, tries array<double>"
    table = (
        map_texts(hashed_texts, match_features, schema, DECODING_BATCH_BYTES)
        .toArrow()
        .sort_by("draw")
    )
    (feature_idx, bounds), (tf, _) = (
        flatten_list_column(table[name].combine_chunks()) for name in ("cues", "tries")
    )
    return _Held(parent_indices(bounds), feature_idx, tf, candidates)


def _non_redundant_features(
    matches: _Held, total_tf: np.ndarray, support: int
) -> np.ndarray:
    """Return a mask of the candidates not made redundant by a stronger feature of equal or higher precision.

    This drops features that only co-occur with a better one, such as rare words in near-duplicate texts.
    """
    is_selected = np.zeros(len(total_tf), bool)
    toxic_tf = np.bincount(matches.cue, matches.tries, len(total_tf))
    text_bounds = lengths_to_bounds(np.bincount(matches.text))
    feature_bounds = lengths_to_bounds(
        np.bincount(matches.cue, minlength=len(total_tf))
    )
    texts_by_feature = matches.text[np.argsort(matches.cue, kind="stable")]
    for candidate, candidate_tf in enumerate(total_tf):
        text_idx = texts_by_feature[
            feature_bounds[candidate] : feature_bounds[candidate + 1]
        ]
        cooccurring, _ = gather(matches.cue, text_bounds, text_idx)
        cooccurring = cooccurring[is_selected[cooccurring]]
        stronger_features = cooccurring[
            toxic_tf[cooccurring] / total_tf[cooccurring]
            >= toxic_tf[candidate] / (candidate_tf + 2)
        ]
        is_selected[candidate] = (
            len(text_idx) - np.bincount(stronger_features).max(initial=0) >= support
        )
    return is_selected


def _fit_noisy_or(
    matches: _Held, total_tf: np.ndarray, n_toxic: int, n_texts: int
) -> tuple[np.ndarray, float]:
    """Estimate the feature and leak probabilities by expectation-maximisation.

    Non-toxic texts contribute only through the totals ``total_tf`` and ``n_texts``.
    """
    text_idx, feature_idx, tf, _ = matches
    probabilities = np.full(len(total_tf), 0.9)
    leak = (n_toxic + 0.1) / (n_texts + 1)
    for _ in range(_EM_STEPS):
        inv_prob_toxic = -1 / np.expm1(
            np.bincount(text_idx, tf * np.log1p(-probabilities)[feature_idx], n_toxic)
            + math.log1p(-leak)
        )
        expected_counts = probabilities * np.bincount(
            feature_idx, tf * inv_prob_toxic[text_idx], len(total_tf)
        )
        probabilities = np.minimum(
            expected_counts / total_tf, total_tf / (total_tf + 0.5)
        )
        leak = (leak * inv_prob_toxic.sum() + 0.1) / (n_texts + 1)
    return probabilities, float(leak)
