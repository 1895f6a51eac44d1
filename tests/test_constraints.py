"""Tests for check and key constraints, which are enforced on every write to a table, from any job."""

import pytest
from pyspark.sql import functions as F

from lossbook.governance.deliveries import apply_deliveries
from lossbook.operators.frames import create_small_df
from lossbook.plans import publishing
from lossbook.plans.rules import enforce_book_rules
from lossbook.sources.catalog import Namespace
from lossbook.sources.constraints import (
    QUARANTINE,
    WARN,
    Check,
    ConstraintError,
    Constraints,
    KeyRule,
)
from tests.books import FIVE_POLICY_BOOK
from tests.support import add_file


def ids(namespace: Namespace, name: str) -> list:
    return [row.id for row in namespace.read_table(name).orderBy("id").collect()]


def numbers(spark, *values):
    return create_small_df(spark, [[value] for value in values], "id long")


@pytest.fixture
def namespace(spark, target) -> Namespace:
    ns = Namespace.open(spark, **target)
    ns.write_table(spark.range(3), "numbers")
    return ns


def test_failing_check_aborts_writes_until_constraint_is_dropped(
    spark, namespace, target
):
    with pytest.raises(ConstraintError, match="positive"):
        namespace.constrain(
            "numbers", Constraints(checks=[Check("positive", "id > 0")])
        )
    namespace.constrain(
        "numbers",
        Constraints(checks=[Check("small", "id < 999"), Check("smaller", "id != -1")]),
    )
    assert [check.name for check in namespace.constraints("numbers").checks] == [
        "small",
        "smaller",
    ]

    # Open a new schema at the same location to simulate a new session without a metastore.
    reopened = Namespace.open(spark, target["schema"] + "_again", target["location"])
    cases = [
        (spark.range(0, 1000, 1, 4), "small"),
        (numbers(spark, -1), "smaller"),
        (spark.sql("SELECT 1"), "small"),
    ]
    for invalid_df, violated_constraint in cases:
        with pytest.raises(ConstraintError) as exc_info:
            reopened.write_table(invalid_df, "numbers")
        assert (exc_info.value.constraint, ids(reopened, "numbers")) == (
            violated_constraint,
            [0, 1, 2],
        )

    reopened.drop_constraints("numbers", "small", "smaller")
    assert reopened.write_table(spark.range(1000), "numbers") == 1000


def test_nulls_and_rows_filtered_by_join_do_not_violate_checks(spark, namespace):
    namespace.constrain("numbers", Constraints(checks=[Check("small", "id < 5")]))
    joined_df = spark.range(100).join(numbers(spark, 1, 4), "id", "left_semi")
    namespace.write_table(joined_df.union(numbers(spark, None)), "numbers")
    assert ids(namespace, "numbers") == [None, 1, 4]


def test_quarantines_rows_with_reasons_and_counts_all_violations(spark, namespace):
    checks = [
        Check("even", "id % 2 = 0", QUARANTINE),
        Check("small", "id < 5", WARN),
        Check("lucky", "id % 13 != 0"),
    ]
    namespace.write_table(spark.range(0), "numbers")
    namespace.constrain("numbers", Constraints(checks=checks))
    assert namespace.write_table(numbers(spark, 1, 2, 6, 13, 13, None), "numbers") == 3
    with pytest.raises(ConstraintError, match="lucky"):
        namespace.write_table(numbers(spark, 3, 26), "numbers")

    assert ids(namespace, "numbers") == [None, 2, 6]
    quarantined_rows = sorted(namespace.read_table("numbers_quarantine").collect())
    assert quarantined_rows == [(1, ["even"]), *[(13, ["even", "small", "lucky"])] * 2]
    assert namespace.statistics("numbers").breaches == {
        "even": 0,
        "small": 1,
        "lucky": 0,
    }
    assert namespace.statistics("numbers_quarantine").breaches == {
        "even": 3,
        "small": 2,
        "lucky": 2,
    }
    namespace.write_table(numbers(spark, 2), "numbers")
    assert ids(namespace, "numbers_quarantine") == []


def test_key_constraints_are_validated_against_post_write_state_of_all_tables(
    spark, namespace
):
    namespace.write_table(numbers(spark, 2, 2, None), "children")
    namespace.constrain("numbers", Constraints(keys=[KeyRule("once", "id")]))
    namespace.constrain(
        "children", Constraints(keys=[KeyRule("known", "id", parent="numbers")])
    )
    cases = [
        ("numbers", (2, 5, 5), "once"),
        ("children", (2, 7), "known"),
        ("numbers", (0, 1), "known"),
    ]
    for name, values, violated_constraint in cases:
        with pytest.raises(
            ConstraintError, match=f"{violated_constraint} is broken: 1 values"
        ):
            namespace.write_table(numbers(spark, *values), name)
        assert (ids(namespace, "numbers"), ids(namespace, "children")) == (
            [0, 1, 2],
            [None, 2, 2],
        )

    with namespace.replacing() as transaction:
        transaction.write(numbers(spark, 7), "children")
        transaction.write(numbers(spark, 7, None, None), "numbers")
    report = apply_deliveries(namespace, [{"children": numbers(spark, 8)}]).first()
    assert (report.outcome, report.rejected_column, ids(namespace, "children")) == (
        "rejected",
        "known",
        [7],
    )


def test_book_constraints_are_enforced_on_later_builds(spark, inputs, target):
    data_dir = inputs(**FIVE_POLICY_BOOK)
    namespace = Namespace.open(spark, **target)
    checks = {
        "claims": [
            {
                "name": "ordinary",
                "condition": "NOT large_loss_flag",
                "action": "quarantine",
            }
        ]
    }
    report = enforce_book_rules(spark, data_dir, checks=checks, **target)
    assert report.collect() == [("claims", "ordinary", "quarantine", 1, 4, 1)]
    assert (
        namespace.read_table("claims_quarantine").agg(F.sum("incurred_loss")).first()[0]
        == 250_000
    )

    add_file(data_dir, "policies", [{"policy_id": "a"}])
    with pytest.raises(ConstraintError, match="pk_policies"):
        publishing.build_book(spark, data_dir, **target)
    assert namespace.read_table("policies").count() == 5


def test_rejects_unknown_check_action():
    with pytest.raises(ValueError, match="ignore"):
        Check("small", "id < 5", "ignore")
