"""The governed portfolio and claims metric views, which define the loss ratio used by every report."""

from dataclasses import replace

from pyspark.sql import DataFrame

from lossbook.functions.money import ratio_sql
from lossbook.operators.buckets import HOT_POLICY
from lossbook.operators.metric_view import MetricView, ViewDefinition

# Claim aggregates computed per policy.
_LOSS_AGGREGATES = {
    "claim_count": "count(*)",
    "incurred_loss": "sum(incurred_loss)",
    "paid_loss": "sum(paid_loss)",
    "case_reserve": "sum(case_reserve)",
    "recovery_amount": "sum(recovery_amount)",
    "large_loss_count": "count_if(large_loss_flag)",
    "large_incurred": "sum(if(large_loss_flag, incurred_loss, 0))",
}
_LOSS_AGGREGATES_SQL = ", ".join(
    f"{aggregate} AS {name}" for name, aggregate in _LOSS_AGGREGATES.items()
)

# Aggregate claims per policy before the left join. This avoids double-counting premium through join
# fan-out, keeps policies without claims, and reduces a fleet policy's claims to a single row.
_POLICIES_WITH_LOSSES = f"""
WITH losses AS (SELECT policy_id, {_LOSS_AGGREGATES_SQL} FROM {{claims}} GROUP BY policy_id)
SELECT policy.*, 1 AS policy_count, {", ".join(f"ifnull(losses.{name}, 0) AS {name}" for name in _LOSS_AGGREGATES)}
FROM {{policies}} AS policy
LEFT JOIN losses ON losses.policy_id = policy.policy_id
"""

# Equivalent query for bucketed tables that shuffles neither table. Claims of the few hot policies are grouped by an
# expression instead of the bucket column, so that Spark reads them in even splits and shuffles only partial sums.
_POLICIES_WITH_BUCKETED_LOSSES = f"""
WITH losses AS (SELECT policy_id, {_LOSS_AGGREGATES_SQL} FROM {{claims}} WHERE {HOT_POLICY} IS NOT TRUE GROUP BY policy_id),
    hot AS (SELECT array(policy_id) AS ids, {_LOSS_AGGREGATES_SQL} FROM {{claims}} WHERE {HOT_POLICY} GROUP BY array(policy_id))
SELECT /*+ BROADCAST(hot) */ policy.*, 1 AS policy_count,
    {", ".join(f"ifnull(losses.{name}, 0) + ifnull(hot.{name}, 0) AS {name}" for name in _LOSS_AGGREGATES)}
FROM {{policies}} AS policy
LEFT JOIN losses ON losses.policy_id = policy.policy_id
LEFT JOIN hot ON hot.ids[0] = policy.policy_id
"""

EARNED = "sum(earned_premium)"
WRITTEN = "sum(written_premium)"
INCURRED = "sum(incurred_loss)"

_POLICY_COUNT = "ifnull(sum(policy_count), 0)"
_LOSS_RATIO = ratio_sql(INCURRED, EARNED)
# Expenses are incurred when a policy is written, so the denominator is written rather than earned premium.
_EXPENSE_RATIO = ratio_sql(
    "sum(commission_amount) + sum(other_expense_amount)", WRITTEN
)

PORTFOLIO = ViewDefinition(
    name="mv_portfolio",
    comment="Underwriting result of the book, from one row per policy with its claims already summed.",
    source=_POLICIES_WITH_LOSSES,
    dimensions={
        "Line of Business": "line_of_business",
        "Region": "region",
        "Underwriting Year": "underwriting_year",
        "Broker": "broker",
        "Policy Status": "policy_status",
    },
    measures={
        "Earned Premium": EARNED,
        "Written Premium": WRITTEN,
        "Incurred Loss": INCURRED,
        "Policy Count": _POLICY_COUNT,
        "Claim Count": "sum(claim_count)",
        "Loss Ratio": _LOSS_RATIO,
        "Expense Ratio": _EXPENSE_RATIO,
        "Combined Ratio": f"{_LOSS_RATIO} + {_EXPENSE_RATIO}",
        "Claim Frequency": ratio_sql("sum(claim_count)", _POLICY_COUNT),
        "Claim Severity": ratio_sql(INCURRED, "sum(claim_count)"),
    },
    synonyms={
        "LOB": "Line of Business",
        "class of business": "Line of Business",
        "EP": "Earned Premium",
        "earned": "Earned Premium",
        "ultimate loss": "Incurred Loss",
        "loss": "Incurred Loss",
        "losses": "Incurred Loss",
        "LR": "Loss Ratio",
        "COR": "Combined Ratio",
        "frequency": "Claim Frequency",
        "severity": "Claim Severity",
        "average severity": "Claim Severity",
    },
    additive=(
        "policy_count",
        "claim_count",
        "written_premium",
        "earned_premium",
        "commission_amount",
        "other_expense_amount",
        "incurred_loss",
    ),
)

_CLAIM_COUNT = "ifnull(sum(claim_count), 0)"

CLAIMS = ViewDefinition(
    name="mv_claims",
    comment="Cost of claims, from one row per claim, whether or not its policy is known.",
    source="""
        SELECT *, int(claim_id IS NOT NULL) AS claim_count, int(large_loss_flag IS TRUE) AS large_loss_count
        FROM {claims}""",
    dimensions={
        "Line of Business": "line_of_business",
        "Region": "region",
        "Cause of Loss": "cause_of_loss",
        "Claim Status": "claim_status",
        "Large Loss": "large_loss_flag",
        "Loss Year": "loss_year",
        "Loss Month": "trunc(loss_date, 'month')",
    },
    measures={
        "Incurred Loss": INCURRED,
        "Paid Loss": "sum(paid_loss)",
        "Case Reserves": "sum(case_reserve)",
        "Recovery Amount": "sum(recovery_amount)",
        "Net Incurred Loss": "sum(net_incurred_loss)",
        "Claim Count": _CLAIM_COUNT,
        "Large Loss Count": "sum(large_loss_count)",
        "Average Severity": ratio_sql(INCURRED, _CLAIM_COUNT),
        "Open Reserve Ratio": ratio_sql("sum(case_reserve)", INCURRED),
    },
    synonyms={
        "LOB": "Line of Business",
        "class of business": "Line of Business",
        "ultimate loss": "Incurred Loss",
        "loss": "Incurred Loss",
        "losses": "Incurred Loss",
        "case reserve": "Case Reserves",
        "reserves": "Case Reserves",
        "outstanding": "Case Reserves",
        "OS": "Case Reserves",
        "severity": "Average Severity",
        "claim severity": "Average Severity",
    },
    additive=(
        "claim_count",
        "large_loss_count",
        "incurred_loss",
        "paid_loss",
        "case_reserve",
        "recovery_amount",
        "net_incurred_loss",
    ),
)


def portfolio_definition_for(claims: DataFrame) -> ViewDefinition:
    """Return the portfolio view definition, using the bucketed source query if the claims are bucketed."""
    return (
        replace(PORTFOLIO, source=_POLICIES_WITH_BUCKETED_LOSSES)
        if HOT_POLICY in claims.columns
        else PORTFOLIO
    )


def mv_portfolio(policies: DataFrame, claims: DataFrame) -> MetricView:
    """Build the policy-grain metric view over valued policies and claims."""
    return portfolio_definition_for(claims).bind(
        policies.sparkSession, policies=policies, claims=claims
    )


def mv_claims(claims: DataFrame) -> MetricView:
    """Build the claim-grain metric view over valued claims."""
    return CLAIMS.bind(claims.sparkSession, claims=claims)
