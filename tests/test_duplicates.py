"""Tests comparing duplicate claim detection and connected components with brute-force reference implementations."""

import itertools
import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from lossbook.operators.components import connected_components
from lossbook.operators.frames import create_small_df
from lossbook.plans.claims import duplicate_claim_groups
from lossbook.sources.inputs import read_input
from tests.books import rows


def reference_connected_components(edges) -> dict:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_groups(claims) -> set[tuple]:
    claims_by_blocking_key = defaultdict(list)
    for claim in claims:
        if (
            None not in (claim.policy_id, claim.cause_of_loss, claim.loss_date)
            and (claim.incurred_loss or 0) > 0
        ):
            claims_by_blocking_key[claim.policy_id, claim.cause_of_loss].append(claim)
    edges = [
        (left.claim_id, right.claim_id)
        for block in claims_by_blocking_key.values()
        for left, right in itertools.combinations(block, 2)
        if abs((left.loss_date - right.loss_date).days) <= 2
        and abs(left.incurred_loss - right.incurred_loss) <= 100
    ]
    amounts = {claim.claim_id: claim.incurred_loss for claim in claims}
    return {
        (
            claim_id,
            min(group),
            len(group),
            float(sum(amounts[member] for member in group)),
        )
        for claim_id, group in reference_connected_components(edges).items()
    }


def assert_groups_are_exact(spark, data_dir):
    actual = duplicate_claim_groups(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        brute_force_groups(read_input(spark, data_dir, "claims").collect())
    )
    return actual


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_duplicate_groups_match_brute_force_on_full_books(spark, request, folder):
    assert_groups_are_exact(spark, request.getfixturevalue(folder))


def test_tolerances_are_inclusive_and_matches_are_transitive(spark, inputs):
    claims = rows(
        "claim_id policy_id cause_of_loss loss_date incurred_loss",
        ("é", "p", "Fire", "2024-01-01", 99.99),
        ("Z", "p", "Fire", "2024-01-03", 199.99),
        ("a", "p", "Fire", "2024-01-05", 299.99),
        ("a cent too far", "p", "Fire", "2024-01-05", 400),
        ("a day too late", "p", "Fire", "2024-01-08", 299.99),
        ("other cause", "p", "fire", "2024-01-01", 99.99),
        ("nothing lost", "p", "Fire", "2024-01-01", 0),
    )
    duplicates = assert_groups_are_exact(spark, inputs(claims=claims))
    assert {(row.claim_id, row.group_id) for row in duplicates} == {
        ("é", "Z"),
        ("Z", "Z"),
        ("a", "Z"),
    }


def test_finds_duplicates_in_skewed_fleet_policy(spark, inputs, at_scale):
    rng = random.Random(1)

    def make_claim(index):
        day, cents = (
            (0, 5_000)
            if index % 3 == 0
            else (rng.randrange(90), rng.randrange(1, 200) * 2_500)
        )
        loss_fields = {
            "loss_date": date(2024, 1, 1) + timedelta(days=day),
            "incurred_loss": Decimal(cents) / 100,
        }
        return {
            "claim_id": f"CLM-{index}",
            "policy_id": "fleet",
            "cause_of_loss": "Collision",
            **loss_fields,
        }

    duplicates = assert_groups_are_exact(
        spark, inputs(claims=map(make_claim, range(1_200)))
    )
    assert len({row.group_id for row in duplicates}) > 20


def test_finds_connected_components_across_partitions(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(400), 400)
    chain = list(itertools.pairwise(nodes[:250]))
    star = [(nodes[250], leaf) for leaf in nodes[251:320]]
    edges = (
        chain
        + star
        + [(rng.choice(nodes[320:]), rng.choice(nodes[320:])) for _ in range(40)]
    )
    edges_df = create_small_df(spark, edges, "node long, other long").repartition(8)
    expected = {
        node: min(component)
        for node, component in reference_connected_components(edges).items()
    }
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())
