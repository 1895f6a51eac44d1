"""Data quality checks for keys and accounting rules. They report violations without modifying the data."""

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.basis import ROUNDING_TOLERANCE, TERM_DAYS
from lossbook.functions.values import null_to_zero, sum_columns
from lossbook.operators.claims import attach_policy_terms, aggregate_claims_by_policy
from lossbook.operators.frames import union_all
from lossbook.operators.metric_view import MetricView
from lossbook.operators.skew import is_broadcastable
from lossbook.sources.workspace import materialize


@dataclass(frozen=True)
class Rule:
    """An accounting rule. Rows with a null in one of its ``columns`` cannot be checked."""

    name: str
    columns: tuple[str, ...]
    breach: str

    def checkable(self) -> Column:
        """Return a predicate that is true when all of the rule's columns are non-null."""
        return functools.reduce(
            operator.and_, [F.col(name).isNotNull() for name in self.columns]
        )

    def breached(self) -> Column:
        """Return a predicate that is true when a row violates the rule. It never evaluates to null."""
        return self.checkable() & F.expr(self.breach)


CLAIM_AMOUNT_RULES = (
    Rule(
        "incurred_is_paid_plus_reserve",
        ("incurred_loss", "paid_loss", "case_reserve"),
        f"abs(incurred_loss - paid_loss - case_reserve) > {ROUNDING_TOLERANCE}",
    ),
    Rule(
        "closed_has_no_reserve",
        ("claim_status", "case_reserve"),
        "claim_status = 'Closed' AND case_reserve != 0",
    ),
)
CLAIM_RULES = (
    *CLAIM_AMOUNT_RULES,
    Rule(
        "report_not_before_loss",
        ("report_date", "loss_date"),
        "report_date < loss_date",
    ),
)
POLICY_RULES = (
    Rule(
        "earned_within_written",
        ("earned_premium", "written_premium"),
        "earned_premium > written_premium",
    ),
)


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null and blank values per column in one pass. Only nulls fail the check."""
    metrics = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.count_if(F.trim(name) == "").alias("blank_count"),
        )
        for name in columns
    ]
    return _aggregate_findings(df, metrics).withColumn(
        "passed", F.col("null_count") == 0
    )


def check_invariants(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count checked rows, uncheckable rows and violations per rule in one pass."""
    metrics = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.count_if(rule.checkable()).alias("checked"),
            F.count_if(~rule.checkable()).alias("unchecked"),
            F.count_if(rule.breached()).alias("breaches"),
        )
        for rule in rules
    ]
    return _aggregate_findings(df, metrics).withColumn("passed", F.col("breaches") == 0)


def _aggregate_findings(df: DataFrame, metrics: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*metrics).alias("findings")).select(F.inline("findings"))


def repeated_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with their ``row_count``."""
    key_counts = (
        df.select(*key_columns)
        .dropna()
        .groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.where(F.col("row_count") > 1)


def check_primary_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate primary keys. ``distinct_rows`` is 1 for exact duplicates and higher for conflicting rows."""
    # Most tables have few duplicates. Finding the duplicate keys first avoids shuffling every full row.
    if not is_broadcastable(df) and is_broadcastable(
        duplicate_keys := materialize(repeated_keys(df, key_columns))
    ):
        df = df.join(duplicate_keys, list(key_columns), "left_semi")
    row_counts = (
        df.dropna(subset=list(key_columns))
        .groupBy(*df.columns)
        .agg(F.count("*").alias("row_count"))
    )
    key_counts = row_counts.groupBy(*key_columns).agg(
        *sum_columns("row_count"), F.count("*").alias("distinct_rows")
    )
    return key_counts.where(F.col("row_count") > 1)


def check_foreign_key(
    child: DataFrame, parent: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return foreign keys with no matching parent, with the child row count for each. Null keys are ignored."""
    key_columns = list(key_columns)
    child = child.select(key_columns)
    parent = parent.select(key_columns)
    child_key_counts = (
        child.dropna().groupBy(key_columns).agg(F.count("*").alias("row_count"))
    )
    if not is_broadcastable(parent) and is_broadcastable(child):
        # An anti join cannot broadcast its left side, so prefilter the parent table to avoid shuffling all of it.
        parent = parent.join(child_key_counts, key_columns, "left_semi")
    return child_key_counts.join(parent, key_columns, "left_anti")


def check_claim_cover(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Return one row per claim and violation: a loss outside the policy term or a mismatched line of business."""
    renamed_claims = claims.withColumnRenamed("line_of_business", "claim_line")
    joined_df = attach_policy_terms(
        renamed_claims, policies, ["line_of_business", "inception_date"]
    )
    days_from_inception = F.datediff("loss_date", "inception_date")
    violations = F.array(
        F.when(days_from_inception < 0, "before_cover").when(
            days_from_inception >= TERM_DAYS, "after_cover"
        ),
        F.when(
            ~F.col("claim_line").eqNullSafe(F.col("line_of_business")), "line_differs"
        ),
    )
    findings = joined_df.select(
        "claim_id",
        F.explode(violations).alias("problem"),
        "policy_id",
        days_from_inception.alias("days_from_inception"),
    )
    return findings.where(F.col("problem").isNotNull())


def reconcile_views(
    policies: DataFrame, claims: DataFrame, portfolio: MetricView, loss_run: MetricView
) -> DataFrame:
    """Reconcile the totals of both metric views against the base tables.

    The portfolio view is expected to exclude only orphan claims. Any other difference indicates
    double-counted premium or dropped rows.
    """
    policy_measures = ["policy_count", "written_premium", "earned_premium"]
    claim_measures = ["claim_count", "incurred_loss"]
    orphan_claims = aggregate_claims_by_policy(claims).join(
        policies, "policy_id", "left_anti"
    )
    sources = [
        (
            "base_total",
            policies.withColumn("policy_count", F.lit(1)).agg(
                *sum_columns(*policy_measures)
            ),
        ),
        (
            "base_total",
            claims.agg(
                F.count("*").alias("claim_count"), *sum_columns("incurred_loss")
            ),
        ),
        ("portfolio_total", portfolio.query([*policy_measures, *claim_measures])),
        ("claims_total", loss_run.query(claim_measures)),
        ("orphan_total", orphan_claims.agg(*sum_columns(*claim_measures))),
    ]

    def unpivot_totals(source: str, totals: DataFrame) -> DataFrame:
        decimal_df = totals.select(
            *[
                null_to_zero(name).cast("decimal(36,2)").alias(name)
                for name in totals.columns
            ]
        )
        return decimal_df.unpivot([], decimal_df.columns, "measure", source)

    unioned_df = union_all(unpivot_totals(source, totals) for source, totals in sources)
    comparison_df = unioned_df.groupBy("measure").agg(
        *[F.max(name).alias(name) for name in unioned_df.columns[1:]]
    )
    base = F.col("base_total")
    orphan_total = null_to_zero("orphan_total")
    is_reconciled = (base == F.col("portfolio_total") + orphan_total) & (
        base == F.coalesce("claims_total", base)
    )
    return comparison_df.withColumns(
        {"orphan_total": orphan_total, "reconciled": is_reconciled}
    )
