"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve their input columns, including any
extra ones. Empty input produces empty output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm.language_id import UNDETERMINED, LanguageModel
from lossbook.llm.mixing import Weights, sort_by_mix_order
from lossbook.llm.near_dedup import drop_near_duplicates
from lossbook.llm.queries import read_table, training_sequences
from lossbook.llm.secret_scan import mask_secrets
from lossbook.sources.workspace import get_job_dir, store

log = logging.getLogger("lossbook.corpus_pipeline")


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns and nest the rest in a struct so an operator cannot overwrite them."""
    passthrough_cols = [
        F.col(_quote_identifier(name))
        for name in docs.columns
        if name not in required_cols
    ]
    return docs.select(*required_cols, F.struct(*passthrough_cols).alias("others"))


def _unpack_passthrough_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    packed_cols = df.schema["others"].dataType.names
    return df.select(
        *[
            F.col("others")[col].alias(col) if col in packed_cols else col
            for col in original_df.columns
        ]
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def keep_identified(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has an undetermined or ambiguous (tied) language.

    If no ``model`` is given, one is fitted on the documents' own labels. Rows are not dropped for a missing label, and
    duplicates are kept or dropped together. If no document is labelled, only texts without letters are dropped.
    """
    model = model or LanguageModel.fit(docs)
    if not model.languages:
        log.warning(
            "No document has a language to learn from, so every text with a letter is kept"
        )
        return docs.where(F.col("text").rlike(r"\p{L}"))
    identified = model.identify(_pack_passthrough_columns(docs, "text"))
    return _unpack_passthrough_columns(
        identified.where((F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")),
        docs,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the lowest id, per near-duplicate cluster. Drop null ids and keep texts with no words."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fully mask credentials in texts of any length and update ``n_chars``.

    No rows are dropped; duplicates and rows with null ids are masked too. Rows without secrets, including those
    with null or empty text, are unchanged.
    """
    masked_df = mask_secrets(
        _pack_passthrough_columns(docs, "doc_id", "text", "n_chars")
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return _unpack_passthrough_columns(masked_df.withColumn("n_chars", n_chars), docs)


def mix_to_weights(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    weights: Weights | None = None,
    budget: int | None = None,
) -> DataFrame:
    """Order documents to match the target source weights, which by default downweight large sources.

    Only sources with no weight and documents that start beyond the character ``budget`` are dropped. Null is treated
    as its own source, null or empty text counts as one character, and duplicate rows are kept adjacent.
    """
    return sort_by_mix_order(docs, weights, budget)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning one row per chunk with its token ids.

    Sequence ids follow the stored mix order, so training respects the mix weights. Long texts are split into chunks,
    and null or empty text yields only the end token. Duplicates and rows with null ids are packed too.
    """
    return training_sequences(docs)


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_credentials),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None, **options: dict
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result under the stage's name.

    Options are keyed by stage name, e.g. ``mixing={"weights": {"web": 1, "books": 3}, "budget": 10**12}``.
    """
    if unknown_stages := set(options) - {name for name, _ in STAGES}:
        raise TypeError(f"There is no stage called {', '.join(sorted(unknown_stages))}")
    docs = read_table(spark, sf_dir, "documents")
    job_dir = get_job_dir(spark, output_dir, "corpus_pipeline")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir, **options.get(name, {})), job_dir, name)
    return docs
