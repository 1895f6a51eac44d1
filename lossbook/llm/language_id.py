"""Language identification with error-correcting output codes.

Each language has a codeword. For each bit, a binary naive Bayes classifier over character n-grams separates the
languages with that bit set from the others. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) selects
the codeword with the lowest exponential loss, weighting each bit by its measured reliability for that language.
"""

import functools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.llm.arrays import Words, deterministic_random, segment_sums
from lossbook.llm.letters import BLANK, is_letter, ngram_hashes, padded_code_points
from lossbook.llm.tasks import map_batches, map_texts, text_slices, with_text_columns
from lossbook.sources.workspace import materialize

UNDETERMINED = "und"

_NGRAM_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 18
# Extra sentinel bucket for positions where no valid n-gram starts.
_NO_NGRAM = 1 << _BUCKET_BITS
_MAX_CODEWORD_LENGTH = 63
# Additive smoothing: the baseline relative frequency of every bucket in every language.
_SMOOTHING = 1e-6
# A text's log-odds are averaged as if it had this many additional uninformative n-grams.
_DAMPING = 16
_SHARPNESS = 5.0
_LANGUAGES_PER_FLUSH = 32


def codewords(num_languages: int) -> np.ndarray:
    """Return one +1/-1 codeword per language, using all binary splits for few languages and random ones for many."""
    num_splits = 2 ** max(num_languages - 1, 0) - 1
    if num_splits <= _MAX_CODEWORD_LENGTH:
        bits = (np.arange(1, num_splits + 1) >> np.arange(num_languages)[:, None]) & 1
    else:
        bits = (
            deterministic_random(num_languages, seed=5)[:, None]
            >> np.arange(_MAX_CODEWORD_LENGTH, dtype=np.uint64)
        ) & 1
        bits = bits[:, bits.min(axis=0) < bits.max(axis=0)]
    return np.where(bits, 1.0, -1.0)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier with at most 63 classifiers of 2**18 weights each, regardless of corpus size.

    Attributes:
        code: The codeword of each language.
        weights: The log-odds of each n-gram bucket, per bit.
        reliability: The normalised weight of each bit in the loss, per language.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, calibration_docs: int = 2000, max_languages: int = 2000
    ) -> "LanguageModel":
        """Fit a model on the ``text`` and ``lang`` of rows that have a known language and at least one letter.

        N-grams are counted over all such rows. Each bit's scale and reliability are calibrated on a sample of
        about ``calibration_docs`` rows per language, selected by text hash. More than ``max_languages`` distinct
        labels raise ``ValueError``, since the column is then unlikely to contain languages.
        """
        labelled_df = docs.select("text", "lang").where(
            (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
        )
        doc_counts = dict(
            sorted(labelled_df.groupBy("lang").count().take(max_languages + 1))
        )
        if len(doc_counts) > max_languages:
            raise ValueError(f"lang has over {max_languages} different values")
        code = codewords(len(doc_counts))
        if len(doc_counts) < 2:
            return cls(
                list(doc_counts), code, np.zeros((0, _NO_NGRAM + 1), np.float32), code
            )

        language_idx = F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
        labelled_df = labelled_df.select(
            "text", language_idx.cast("int").alias("language")
        )
        model = cls(
            list(doc_counts), code, _fit_classifiers(labelled_df, code), np.abs(code)
        )
        sample_rate = F.lit(
            [calibration_docs / count for count in doc_counts.values()]
        )[F.col("language")]
        return model._calibrated(
            labelled_df.where(
                F.pmod(F.xxhash64("text"), F.lit(2**52)) < sample_rate * 2**52
            )
        )

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean log-odds per bit, and whether the text contains a letter."""
        words, buckets, bounds = _ngram_buckets(texts)

        def sum_per_text(weights: np.ndarray) -> np.ndarray:
            word_sums = segment_sums(weights.take(buckets).sum(axis=0), bounds).astype(
                float
            )
            return segment_sums(word_sums[words.codes], words.bounds)

        ngram_counts = sum_per_text(
            (np.arange(_NO_NGRAM + 1) < _NO_NGRAM).astype(np.float32)
        )
        log_odds = np.reshape(
            [sum_per_text(weights) for weights in self.weights],
            (len(self.weights), len(texts)),
        )
        return (log_odds / (ngram_counts + _DAMPING)).T, ngram_counts > 0

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Compute the weighted exponential loss of each language's codeword for each row of margins."""
        set_bits = self.reliability * (self.code > 0)
        clear_bits = self.reliability * (self.code < 0)
        return np.exp(-margins) @ set_bits.T + np.exp(margins) @ clear_bits.T

    def identify(self, docs: DataFrame, least_lead: float = 0.05) -> DataFrame:
        """Add ``lang_pred``, its ``score`` (0 to 1) and an ``ambiguous`` flag, based only on ``text``.

        A text is ambiguous if its two lowest losses are within ``least_lead`` of each other. Ties are broken by
        language name. Null texts and texts without letters get ``und`` with score 0 and are not ambiguous; the same
        applies to every text if the model has no languages. All input rows and columns are preserved, except that
        columns with the same names as the outputs are replaced. Empty input gives empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        predict = functools.partial(_predict, broadcast_model, least_lead)
        return with_text_columns(
            docs, predict, "lang_pred string, score double, ambiguous boolean"
        )

    def _calibrated(self, sample_df: DataFrame) -> "LanguageModel":
        """Scale each classifier to a mean absolute margin of 1, and weight it by its accuracy per language."""
        broadcast_model = sample_df.sparkSession.sparkContext.broadcast(self)

        def evaluate_batch(batch: pa.RecordBatch) -> Sequence:
            language = batch["language"].to_numpy()
            agreement = (
                broadcast_model.value.margins(batch["text"])[0]
                * broadcast_model.value.code[language]
            )
            rows, bits = np.indices(agreement.shape).reshape(2, -1)
            return language[rows], bits, agreement.ravel()

        grouped = map_texts(
            sample_df, evaluate_batch, "language int, bit int, agreement double"
        ).groupBy("language", "bit")
        metrics_df = grouped.agg(
            (F.count_if(F.col("agreement") > 0) + 1) / (F.count("*") + 2),
            F.avg(F.abs("agreement")),
        )
        accuracy, mean_abs_margins = np.ones((2, *self.code.shape))
        for language, bit, bit_accuracy, mean_abs_margin in metrics_df.collect():
            accuracy[language, bit], mean_abs_margins[language, bit] = (
                bit_accuracy,
                mean_abs_margin,
            )
        scale = np.maximum(mean_abs_margins.mean(axis=0), 0.1).astype(np.float32)
        reliability = accuracy / accuracy.sum(axis=1, keepdims=True)
        return replace(
            self, weights=self.weights / scale[:, None], reliability=reliability
        )


def _predict(shared, least_lead: float, texts: pa.Array) -> Sequence:
    model = shared.value
    if not model.languages:
        return (
            [UNDETERMINED] * len(texts),
            np.zeros(len(texts)),
            np.zeros(len(texts), bool),
        )
    margins, has_letter = model.margins(texts)
    losses = model.losses(margins)
    loss_gaps = losses - losses.min(axis=1, keepdims=True)
    predictions = np.where(
        has_letter,
        np.array(model.languages, object)[losses.argmin(axis=1)],
        UNDETERMINED,
    )
    scores = has_letter / np.exp(-_SHARPNESS * loss_gaps).sum(axis=1)
    return (
        predictions,
        scores,
        has_letter & (np.count_nonzero(loss_gaps <= least_lead, axis=1) > 1),
    )


def _ngram_buckets(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the texts' words, each distinct word's n-gram buckets by order and position, and per-word bounds."""
    words = Words.of(pc.utf8_lower(texts))
    chars, bounds = padded_code_points(words.distinct)
    ngrams = ngram_hashes(np.where(is_letter(chars), chars, BLANK), _NGRAM_ORDERS)
    buckets = [
        np.where(is_valid, hashes >> (64 - _BUCKET_BITS), _NO_NGRAM).view(np.int64)
        for hashes, is_valid in ngrams
    ]
    return words, np.array(buckets), bounds


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    counts_by_language = defaultdict(lambda: np.zeros(_NO_NGRAM + 1, np.int64))

    def flush() -> Iterator[Sequence]:
        while counts_by_language:
            language, counts = counts_by_language.popitem()
            buckets = np.flatnonzero(counts[:_NO_NGRAM])
            yield np.full(len(buckets), language), buckets, counts[buckets]

    for batch in text_slices(batches):
        for language in batch["language"].unique():
            words, buckets, bounds = _ngram_buckets(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            occurrences = np.repeat(np.bincount(words.codes), np.diff(bounds))
            for order_buckets in buckets:
                np.add.at(
                    counts_by_language[language.as_py()], order_buckets, occurrences
                )
            if len(counts_by_language) > _LANGUAGES_PER_FLUSH:
                yield from flush()
    yield from flush()


def _fit_classifiers(labelled_df: DataFrame, code: np.ndarray) -> np.ndarray:
    """Compute each bucket's log-odds between the two classes of each bit, weighting all languages equally."""
    counts_df = materialize(
        map_batches(labelled_df, _count_ngrams, "language int, bucket int, uses long")
        .groupBy("language", "bucket")
        .agg(F.sum("uses").alias("uses"))
    )
    totals = dict(counts_df.groupBy("language").sum("uses").collect())
    frequency = (
        F.col("uses")
        / F.lit([float(totals.get(idx, 1)) for idx in range(len(code))])[
            F.col("language")
        ]
    )

    def mean_frequency(language_mask: np.ndarray):
        language_ids = np.flatnonzero(language_mask).tolist()
        return (
            F.sum(F.when(F.col("language").isin(language_ids), frequency).otherwise(0))
            / len(language_ids)
            + _SMOOTHING
        )

    log_odds = [
        F.log(mean_frequency(bit > 0) / mean_frequency(bit < 0)).cast("float")
        for bit in code.T
    ]
    table = (
        counts_df.groupBy("bucket").agg(F.array(*log_odds).alias("log_odds")).toArrow()
    )
    weights = np.zeros((code.shape[1], _NO_NGRAM + 1), np.float32)
    weights[:, table["bucket"].to_numpy()] = (
        pc.list_flatten(table["log_odds"]).to_numpy().reshape(-1, len(weights)).T
    )
    return weights
