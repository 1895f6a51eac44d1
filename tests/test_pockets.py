"""Test the pruned search for pockets (policy segments) with excess loss against a brute-force search."""

import itertools
import random
from collections import defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest

from lossbook.operators.frames import create_small_df
from lossbook.operators.metric_view import MetricView
from lossbook.operators.pockets import find_pockets
from lossbook.operators.views import PORTFOLIO

NAMES = ["a", "b", "c", "d", "e"]


def make_view(spark, policies: list[tuple]) -> MetricView:
    schema = "a string, b int, c string, d string, e string, earned_premium long, incurred_loss long, policy_count int"
    df = create_small_df(spark, [(*policy, 1) for policy in policies], schema)
    return MetricView(replace(PORTFOLIO, dimensions={name: name for name in NAMES}), df)


def brute_force_pockets(policies: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for policy, mask in itertools.product(
        policies, itertools.product((0, 1), repeat=len(NAMES))
    ):
        if any(mask) and None not in (
            values := tuple(itertools.compress(policy, mask))
        ):
            groups[mask, values].append(policy)
    loss_ratio = Fraction(sum(p[6] for p in policies), sum(p[5] or 0 for p in policies))
    pockets = set()
    for members in groups.values():
        *columns, earned, incurred = zip(*members)
        shared_values = [
            column[0] if len(set(column)) == 1 else None for column in columns
        ]
        pockets.add(
            (
                *shared_values,
                len(members),
                sum(incurred) - loss_ratio * sum(filter(None, earned)),
            )
        )
    return sorted(
        pockets,
        key=lambda pocket: (
            -pocket[-1],
            [(value is None, value) for value in pocket[:5]],
        ),
    )


@pytest.mark.parametrize(("k", "sign"), [(12, 1), (10_000, -1)])
def test_top_k_pockets_match_brute_force(spark, at_scale, k, sign):
    rng, policies = random.Random(k), []
    for _ in range(300):
        # One attribute is constant, one is functionally dependent on another, and small amounts produce ties.
        town = rng.choice([None, *"pqrstuvwxyÉZ"])
        values = (
            rng.choice("AaB"),
            rng.choice([None, 9, 10, 11]),
            "same",
            town,
            town and str(town < "t"),
        )
        policies.append(
            (
                *values,
                rng.choice([None, 0, sign, 2 * sign]),
                rng.choice([0] * 12 + [1, 1, 9]),
            )
        )
    result = find_pockets(make_view(spark, policies), NAMES, k)
    expected = brute_force_pockets(policies)

    top_k = [pocket for pocket in expected if pocket[-1] > 0][:k]
    rows = result.pockets.select(
        "position", *NAMES, "policy_count", "excess_loss"
    ).collect()
    assert rows == [
        (rank, *pocket[:-1], pytest.approx(float(pocket[-1])))
        for rank, pocket in enumerate(top_k, 1)
    ]
    assert (
        result.weighed < len(expected)
        if k < len(expected)
        else result.weighed <= len(expected)
    )


def test_book_without_earned_premium_has_no_pockets(spark):
    assert find_pockets(
        make_view(spark, [("A", 1, "c", "d", "e", None, 5)]), NAMES, 3
    ).pockets.isEmpty()
