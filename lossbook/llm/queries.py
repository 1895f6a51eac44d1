"""Queries that run each corpus operator on a directory of tables, using production settings.

The directory contains ``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, toxic)`` and
``embeddings(vec_id, embedding, label)`` as Parquet.
"""

import itertools
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm.exact_search import exact_top_k
from lossbook.llm.hard_negatives import mine_hard_negatives
from lossbook.llm.language_id import LanguageModel
from lossbook.llm.mixing import Weights, mix_sources
from lossbook.llm.near_dedup import find_near_duplicates
from lossbook.llm.packing import tokenize_and_split, pack, pack_in_order
from lossbook.llm.quantised_search import nearest_neighbours
from lossbook.llm.secret_scan import BASE_SECRET_KINDS, find_secrets
from lossbook.llm.source_audit import audit_sources
from lossbook.llm.substring_dedup import dedup_substrings
from lossbook.llm.suffix_dedup import remove_duplicate_spans
from lossbook.llm.token_shards import TokenShards
from lossbook.llm.tokenizing import tokenizer_file
from lossbook.llm.toxicity import ToxicityModel
from lossbook.llm.vector_tiles import is_finite_vector
from lossbook.sources.files import exists, join_path
from lossbook.sources.inputs import input_path
from lossbook.sources.workspace import get_job_dir

_PACKING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for a query. Only available for queries expressible in SQL."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _quantise_embeddings(embeddings: DataFrame) -> DataFrame:
    finite = embeddings.where(is_finite_vector(F.col("embedding")))
    return finite.withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 inner products for every 50th vector, with components quantised in steps of 1/256."""
    vectors = _quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    return exact_top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th vector, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def mixing_schedule(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Weights | None = None,
    budget: int | None = None,
) -> DataFrame:
    """Return the position of each document segment when sources are mixed at the target weights.

    Weights and budget are in characters. By default, large sources are downweighted and no data is dropped.
    """
    return mix_sources(read_table(spark, data_dir, "documents"), weights, budget)


def training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize documents and pack their pieces into 4096-token sequences, following storage order."""
    return pack_in_order(docs, tokenizer_file(_PACKING_TOKENIZER), end_id=1).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning each piece's position and a checksum instead of its ids."""
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(_PACKING_TOKENIZER),
        end_id=1,
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _assign_fold(5) == 0
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    predictions = LanguageModel.fit(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def write_token_shards(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards, and read back each document's position, length and checksum.

    Each run with the same ``output_dir`` writes a new numbered version and leaves earlier versions unchanged.
    """
    docs = read_table(spark, data_dir, "documents")
    job_dir = get_job_dir(spark, output_dir, "token_shards")
    version_paths = (
        join_path(job_dir, f"edition-{version}") for version in itertools.count(1)
    )
    path = next(
        version_path
        for version_path in version_paths
        if not exists(spark, version_path)
    )
    shards = TokenShards.write(
        docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=0
    )
    return shards.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report the removed spans."""
    return dedup_substrings(read_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for the three base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [kind.name for kind in BASE_SECRET_KINDS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank other sources by divergence and list its 200 most overrepresented terms."""
    return audit_sources(
        read_table(spark, data_dir, "documents"), top_terms=200, least_docs=3
    )


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, with a digest of the remainder."""
    return remove_duplicate_spans(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def hard_negatives_of(embeddings: DataFrame) -> DataFrame:
    """For every 100th vector and its top 5 positives, mine 10 negatives scoring 30% to 90% of the positive's score."""
    vectors = _quantise_embeddings(embeddings)
    is_anchor = F.col("vec_id") % 100 == 0
    return mine_hard_negatives(
        vectors, is_anchor, positives=5, negatives=10, band_percent=(30, 90)
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine hard negatives for every 100th vector, using the labels in the embeddings table."""
    return hard_negatives_of(read_table(spark, data_dir, "embeddings"))


ALL_QUERIES = (
    top_inner_products,
    nearest_vectors,
    mixing_schedule,
    pack_documents,
    score_toxicity,
    identify_languages,
    write_token_shards,
    remove_repeated_passages,
    group_near_duplicates,
    scan_secrets,
    source_divergence,
    remove_repeated_bytes,
    hard_negatives,
)
