"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import itertools
import random
import re
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lossbook.operators.frames import create_small_df

SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni no ra shi mu".split(),
    "bb": "ber gen sch ung ach ein lich keit ver zu ö st".split(),
    "cc": "eau ment tion qu é ou le aux oi elle ç re".split(),
    "dd": "ción ado ez ñ ll os que mente í ra da ue".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "1234 !!",
    "😀 é   漢字 İß\x00",
    "word " * 30_000,
    "y" * 50_000,
]


def words(rng: random.Random, num_words: int, language: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate a random text with the given number of words."""
    return " ".join(words(rng, num_words, language))


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return create_small_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    """Return the set of five-word shingles in a text."""
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def similarity_groups(
    texts: Mapping[int, str | None], threshold_pct: int
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using all-pairs Jaccard similarity."""
    shingle_sets, components = {key: shingles(text) for key, text in texts.items()}, {
        key: key for key in texts
    }
    for left, right in itertools.combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted((components[left], components[right]))
            if low != high:
                components = {
                    key: low if value == high else value
                    for key, value in components.items()
                }
    return components


def query_duckdb(sql: str, data_dir: str, table: str) -> pa.Table:
    """Run a DuckDB query against one Parquet table in the data directory."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()
