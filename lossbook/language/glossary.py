"""The business glossary: one page per term, and links from terms to questions and data assets.

Synonyms are separated by commas. Linked assets are separated by `` / `` and are written as
``catalog.schema.table[.column][ (measure Name)]``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.text import normalize_text, pieces, tidy
from lossbook.operators.skew import skew_join


def _split_synonyms() -> Column:
    return pieces("synonyms", ",")


def _split_linked_assets() -> Column:
    return pieces("linked_asset", " / ")


def get_rejected_terms(glossary: DataFrame) -> DataFrame:
    """Return the rows that cannot become a page because their term is blank."""
    return glossary.where(tidy("term").isNull())


def build_draft_pages(glossary: DataFrame) -> DataFrame:
    """Build one draft page per exact term spelling, merging the synonyms and assets of duplicate rows."""

    def merge_distinct(entries: Column) -> Column:
        return F.array_distinct(F.flatten(F.sort_array(F.collect_set(entries))))

    pages = (
        glossary.where(tidy("term").isNotNull())
        .groupBy("term")
        .agg(
            F.max(tidy("definition")).alias("definition"),
            F.max(tidy("business_use")).alias("business_use"),
            merge_distinct(_split_synonyms()).alias("synonyms"),
            merge_distinct(_split_linked_assets()).alias("assets"),
        )
    )
    overlaps = (
        _find_term_mentions(pages)
        .groupBy("term")
        .agg(F.sort_array(F.collect_set(tidy("other"))).alias("overlaps"))
    )
    with_overlaps = pages.join(overlaps, "term", "left")
    return with_overlaps.withColumns(
        {"overlaps": F.coalesce("overlaps", F.array()), "status": F.lit("draft")}
    )


def _find_term_mentions(pages: DataFrame) -> DataFrame:
    """Pair each term with every ``other`` term whose name occurs anywhere in its definition.

    Each definition is split into substrings of every distinct name length, which are equi-joined to the
    names. The cost is therefore linear in the size of the glossary rather than quadratic.
    """
    names = pages.select(
        F.col("term").alias("other"), normalize_text("term").alias("name")
    )
    name_lengths = names.agg(F.collect_set(F.length("name"))).scalar()
    text, length = F.col("text"), F.col("length")
    definitions = pages.select(
        "term", F.lower("definition").alias("text"), name_lengths.alias("lengths")
    )
    per_length = definitions.withColumn("length", F.explode("lengths")).where(
        length <= F.length(text)
    )
    substrings = F.transform(
        F.sequence(F.lit(1), F.length(text) - length + 1),
        lambda pos: text.substr(pos, length),
    )
    candidates = per_length.select(
        "term", F.explode(F.array_distinct(substrings)).alias("name")
    )
    matches = skew_join(candidates, names, "name", spread_by="term", how="inner")
    return matches.where(F.col("term") != F.col("other"))


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Flatten pages to one row per ``term``, ``kind`` and ``entry``."""
    entries_by_kind = {
        "name": F.array(tidy("term")),
        "definition": F.array("definition"),
        "business_use": F.array("business_use"),
        "synonym": F.col("synonyms"),
        "asset": F.col("assets"),
        "overlap": F.col("overlaps"),
    }
    section_map = F.map_from_arrays(
        F.lit(list(entries_by_kind)), F.array(*entries_by_kind.values())
    )
    sections = pages.select("term", F.explode(section_map).alias("kind", "entries"))
    return sections.select("term", "kind", F.explode("entries").alias("entry")).dropna(
        subset="entry"
    )


def explode_term_names(glossary: DataFrame) -> DataFrame:
    """Explode each glossary row to one row per ``name``; ``matched_by`` is ``term`` or ``synonym``."""
    names = F.array_distinct(
        F.array_append(
            F.transform(_split_synonyms(), lambda name: F.lower(name)),
            normalize_text("term"),
        )
    )
    exploded = glossary.withColumn("name", F.explode(names)).dropna(subset="name")
    return exploded.withColumn(
        "matched_by",
        F.when(F.col("name") == normalize_text("term"), "term").otherwise("synonym"),
    )


def link_terms(
    df: DataFrame, phrase_column: str, glossary: DataFrame, id_column: str
) -> DataFrame:
    """Match a column of phrases to every term of that name, with its definition and assets.

    The catalog is stripped from asset paths because it differs between environments.
    """
    paths = F.transform(
        F.filter(_split_linked_assets(), lambda asset: asset.contains(".")),
        lambda asset: F.regexp_replace(asset, r"\A[^.]*\.", ""),
    )
    assets = F.when(F.size(paths) > 0, F.array_join(paths, "|")).alias("assets")
    terms = explode_term_names(glossary).select(
        "name", "term", "matched_by", "definition", assets
    )
    phrases = df.select(id_column, normalize_text(phrase_column).alias("name"))
    return skew_join(phrases, terms, "name", spread_by=id_column, how="inner").drop(
        "name"
    )


def explode_asset_links(glossary: DataFrame) -> DataFrame:
    """Explode to one row per link and parse its ``asset``, ``column`` and ``measure`` (null when absent)."""
    links = glossary.withColumn("link", F.explode(_split_linked_assets()))
    patterns = {
        "asset": r"\A[^.]*\.[^.]*\.([^. ]*)",
        "column": r"\A[^.]*\.[^.]*\.[^. ]*\.([^. ]*)",
        "measure": r"\(measure ([^)]*)\)",
    }
    return links.withColumns(
        {
            name: tidy(F.regexp_extract("link", pattern, 1))
            for name, pattern in patterns.items()
        }
    )


def measure_definitions(glossary: DataFrame) -> DataFrame:
    """Return the approved ``definition`` of each ``measure``, taken from the linking term that sorts first."""
    measure = F.regexp_replace(F.lower("measure"), " +", "_").alias("measure")
    return (
        explode_asset_links(glossary)
        .groupBy(measure)
        .agg(F.min_by("definition", "term").alias("definition"))
    )
