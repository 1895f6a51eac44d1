"""Apply policy amendments to a stored book, shuffling only the changed rows.

A policy change also affects its claims' regions and its premium schedule. Only those rows are revalued and rejoined.
All other rows are copied by the task that reads them and stay in their buckets. Metric view summaries are updated
incrementally by retracting the old rows and adding the new ones, without rescanning the fact tables.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.governance import gold
from lossbook.governance.deliveries import recertify_assets
from lossbook.governance.summaries import SummarisedView, has_summaries
from lossbook.operators.buckets import (
    BUCKET_KEY,
    HOT_POLICY,
    bucket_count,
    repartition_by_bucket,
    join_parent,
)
from lossbook.operators.claims import enrich_claims
from lossbook.operators.feed import get_latest_changes
from lossbook.operators.frames import run_concurrently, union_all
from lossbook.operators.policies import enrich_policies, value_policies
from lossbook.operators.skew import is_broadcastable
from lossbook.operators.views import CLAIMS, PORTFOLIO, mv_claims, mv_portfolio
from lossbook.sources.catalog import Namespace
from lossbook.sources.files import hash_input_files
from lossbook.sources.inputs import input_schema
from lossbook.sources.published import TableLayout
from lossbook.sources.workspace import materialize

# Tracks the last applied version of each policy, with a hash of the policies table it applies to.
VERSIONS = "policy_versions"

Tables = Mapping[str, DataFrame]


def amend_policies(
    namespace: Namespace,
    messages: DataFrame,
    certified_by: str = gold.DEFAULT_CERTIFIER,
) -> int:
    """Apply the latest parsed change message per policy to the stored book and return the number of policies affected.

    Messages no newer than the last applied version are skipped, so batches may overlap or arrive out of order.
    Replacing the policies by other means invalidates the tracked versions. The valuation date and claim amounts are
    unchanged. Claims of voided policies are kept as orphans. All tables are updated in one atomic commit.
    """
    edition = namespace.edition()
    tables = {name: namespace.read_table(name) for name in gold.TABLES}
    latest = get_latest_changes(messages).withColumn(
        "version", F.struct("changed_at", "feed_seq")
    )
    applied = latest.select(BUCKET_KEY, "version").limit(0)
    if namespace.has(VERSIONS):
        policies_hash = hash_input_files(
            edition.tables["policies"].read(namespace.spark, namespace.location)
        )
        applied = (
            namespace.read_table(VERSIONS)
            .where(F.col("content") == policies_hash)
            .drop("content")
        )
    joined = latest.join(
        applied.withColumnRenamed("version", "applied"), BUCKET_KEY, "left"
    )
    changes = materialize(
        joined.where(F.col("applied").isNull() | (F.col("version") > F.col("applied")))
    )
    if not (change_count := changes.count()):
        return 0

    changed_keys = changes.select(BUCKET_KEY)
    before = {
        name: materialize(_filter_by_policies(tables[name], changed_keys, "left_semi"))
        for name in ("policies", "claims")
    }
    after = _build_amended_tables(
        namespace, changes, before["claims"], edition.valued_at
    )
    summaries = {
        name: SummarisedView(namespace, name)
        for name in gold.VIEW_TABLES
        if has_summaries(namespace, name)
    }
    with namespace.replacing() as transaction:

        def write(name: str) -> DataFrame:
            layout = edition.tables[name].layout
            return transaction.write(
                replace_policy_rows(tables[name], changed_keys, after[name], layout),
                name,
                layout,
                amending=True,
            )

        policies, *_ = run_concurrently(
            *[lambda name=name: write(name) for name in after]
        )
        versions = applied.join(changed_keys, BUCKET_KEY, "left_anti").union(
            changes.select(*applied.columns)
        )
        transaction.write(
            versions.withColumn("content", F.lit(hash_input_files(policies))), VERSIONS
        )
        gold.withdraw_certification(namespace, gold.VIEW_TABLES)
    recertify_assets(namespace, list(after), certified_by)

    for name, view in summaries.items():
        if any(map(transaction.newly_set_aside, gold.VIEW_TABLES[name])):
            view.renew()
        else:
            view.follow(
                added=_get_view_source_rows(after)[name],
                retracted=_get_view_source_rows(before)[name],
            )
    return change_count


def replace_policy_rows(
    target: DataFrame, keys: DataFrame, updates: DataFrame, layout: TableLayout
) -> DataFrame:
    """Return ``target`` with the rows for the policy ``keys`` replaced by ``updates``, ready to write in ``layout``."""
    if layout.bucket_by:
        # A sort-merge join forces a bucketed scan, so the file count per bucket does not grow over time.
        keys = keys.hint("merge")
        updates = repartition_by_bucket(updates, layout.buckets)
    elif "claim_id" not in target.columns and not is_broadcastable(keys):
        # The table must be shuffled and sorted, so limit each partition to the size of a bucket.
        num_partitions = max(
            bucket_count(target),
            int(target.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        target = repartition_by_bucket(target, num_partitions)
        keys = repartition_by_bucket(keys, num_partitions)
    return union_all([_filter_by_policies(target, keys, "left_anti"), updates]).select(
        *target.columns
    )


def _filter_by_policies(df: DataFrame, policy_keys: DataFrame, how: str) -> DataFrame:
    if "claim_id" in df.columns:
        return join_parent(df, policy_keys, BUCKET_KEY, spread_by="claim_id", how=how)
    return df.join(policy_keys, BUCKET_KEY, how)


def _build_amended_tables(
    namespace: Namespace, changes: DataFrame, claims: DataFrame, valued_at: date
) -> Tables:
    """Build replacement rows for the changed policies. Policies that will be quarantined are treated as voided."""
    upserts = changes.where(~F.col("voided")).select(*input_schema("policies").names)
    policies = materialize(
        enrich_policies(
            value_policies(upserts, valued_at), namespace.read_table("customers")
        )
    )
    valid_policies, _ = namespace.constraints("policies").sorted_out(
        policies, "policies"
    )
    return {
        "policies": policies,
        "claims": materialize(enrich_claims(claims, valid_policies)),
        "premiums": gold.build_premiums_table(valid_policies, valued_at),
    }


def _get_view_source_rows(tables: Tables) -> Tables:
    claims = tables["claims"].drop(HOT_POLICY)
    return {
        PORTFOLIO.name: mv_portfolio(tables["policies"], claims).rows,
        CLAIMS.name: mv_claims(claims).rows,
    }
