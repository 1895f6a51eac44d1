"""Tag assets with a business domain and report on their trust indicators."""

import functools
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.dates import days_until
from lossbook.functions.values import null_to_zero
from lossbook.governance.gold import ASSETS, TABLES, VIEW_TABLES, is_certified
from lossbook.language.glossary import explode_asset_links
from lossbook.operators.frames import create_small_df, union_all
from lossbook.sources.catalog import TableMetadata, Namespace
from lossbook.sources.footers import read_footer_stats
from lossbook.sources.stored_views import DEFINITION_KEY

DEFAULT_DOMAIN = "Insurance"


def tag_assets(
    namespace: Namespace, assets: Iterable[str], domain: str, owner: str | None = None
) -> None:
    """Tag assets with a domain, leaving their comments, keys and certification unchanged."""
    for name in assets:
        namespace.set_properties(
            name, {"domain": domain, **({"business_owner": owner} if owner else {})}
        )


def trust_report(
    namespace: Namespace, glossary: DataFrame, valuation_date: date
) -> DataFrame:
    """Report domain, size, freshness, glossary terms, certification and documentation for the schema's book assets.

    Row counts and latest dates come from statistics collected at write time. For tables modified since then or
    written externally, they come from the Parquet footers. A table is scanned only if neither is available.
    """

    @functools.cache
    def get_stats_df(table: str) -> DataFrame:
        date_col = TABLES[table].dated_by
        if stats := _get_table_stats(namespace, table, date_col):
            return create_small_df(
                namespace.spark, [stats], "row_count long, latest string"
            )
        return (
            namespace.read_table(table)
            .agg(F.count("*"), F.max(date_col))
            .toDF("row_count", "latest")
        )

    def profile_asset(asset: TableMetadata) -> DataFrame:
        latest_date = F.col("latest").cast("date")
        # A metric view has the same grain as its first source table.
        return get_stats_df(VIEW_TABLES.get(asset.name, [asset.name])[0]).select(
            F.lit(asset.name).alias("asset"),
            F.lit(
                "metric_view" if DEFINITION_KEY in asset.properties else "table"
            ).alias("asset_type"),
            F.lit(asset.properties.get("domain")).cast("string").alias("domain"),
            "row_count",
            latest_date.alias("latest_date"),
            days_until(valuation_date, latest_date).alias("days_behind"),
            F.lit(is_certified(asset.properties)).alias("certified"),
            F.lit(bool((asset.comment or "").strip())).alias("documented"),
        )

    profiles = union_all(
        profile_asset(namespace.describe_table(name))
        for name in namespace.list_tables()
        if name in ASSETS
    )
    links = explode_asset_links(glossary).where(F.col("asset").isin(*ASSETS))
    # One row per asset, so this is small enough to broadcast.
    term_counts = F.broadcast(
        links.groupBy("asset").agg(F.count_distinct("term").alias("terms"))
    )
    return profiles.join(term_counts, "asset", "left").select(
        *profiles.columns[:-2],
        null_to_zero("terms").alias("glossary_terms"),
        "certified",
        "documented",
    )


def _get_table_stats(
    namespace: Namespace, table: str, date_col: str
) -> Sequence | None:
    """Return a table's row count and latest date from metadata, or None if a scan is required."""
    if (stats := namespace.statistics(table)) and date_col in stats.latest_dates:
        return stats.row_count, stats.latest_dates[date_col]
    if (date_col, "date") in namespace.read_table(table).dtypes and (
        parquet_dir := namespace.parquet_folder(table)
    ):
        return read_footer_stats(namespace.spark, parquet_dir, date_col)
    return None
