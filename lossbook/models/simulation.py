"""Generate a synthetic loss run for a real book of policies, for testing reports and sizing clusters.

Every random number is a hash of the seed, policy ID, loss number and a salt. There is no RNG state,
so tasks are safe to retry and results do not depend on row order or partitioning.
"""

import itertools
import math
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.basis import TERM_DAYS
from lossbook.functions.money import MONEY
from lossbook.functions.text import business_key
from lossbook.functions.values import lookup_constant
from lossbook.operators import claims
from lossbook.sources.inputs import input_schema


class LossProfile(NamedTuple):
    """A line's loss assumptions: frequency per policy year, lognormal severity, report lag in days, percent by cause."""

    frequency: float
    log_size: float
    log_spread: float
    mean_lag: float
    causes: Mapping[str, int]


# The assumptions for each line of business.
PROFILES = {
    "Property": LossProfile(
        0.55,
        8.9,
        1.2,
        20.0,
        {
            "Fire": 25,
            "Windstorm": 20,
            "Water Damage": 25,
            "River Flood": 15,
            "Burglary": 15,
        },
    ),
    "Motor": LossProfile(
        1.35,
        7.7,
        0.9,
        12.0,
        {
            "Collision": 45,
            "Third-Party PD": 25,
            "Third-Party BI": 10,
            "Theft": 10,
            "Hail/Ice": 10,
        },
    ),
    "Liability": LossProfile(
        0.45,
        9.3,
        1.4,
        95.0,
        {
            "Bodily Injury": 40,
            "Property Damage": 25,
            "Negligence": 25,
            "Faulty Product": 10,
        },
    ),
    "Marine": LossProfile(
        0.75,
        8.7,
        1.15,
        40.0,
        {
            "Cargo Damage": 40,
            "Rough Seas": 25,
            "Vessel Collision": 20,
            "Cargo Theft": 15,
        },
    ),
}
CATASTROPHE_CHANCE = 0.012
CATASTROPHE_FACTORS = (8, 25)
RECOVERY_CHANCE, RECOVERY_RATES = 0.4, (0.05, 0.3)
PAID_SHARES_WHILE_OPEN = (0.1, 0.7)
NUM_HANDLERS = 25

_DRAW_BITS = 52


def simulate_loss_run(
    policies: DataFrame, valuation_date: date, seed: int
) -> DataFrame:
    """Simulate claims for all policies that have a loss profile, in the claims input schema plus ``claim_no``."""

    def uniform(salt: str, low: float = 0, high: float = 1) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "policy_id", "loss_no", F.lit(salt)),
            64 - _DRAW_BITS,
        )
        return low + (high - low) * (bits + 0.5) / 2**_DRAW_BITS

    def lob_param(getter) -> Column:
        return lookup_constant(
            "line_of_business",
            {lob: getter(profile) for lob, profile in PROFILES.items()},
        )

    def inverse_cdf(thresholds: Column, draw: Column) -> Column:
        return F.size(F.filter(thresholds, lambda threshold: threshold < draw))

    eligible = policies.where(
        F.col("line_of_business").isin(*PROFILES) & F.col("inception_date").isNotNull()
    )
    loss_count = inverse_cdf(
        lob_param(lambda profile: _poisson_cdf(profile.frequency)), uniform("count")
    )
    terms = eligible.select(
        "policy_id", "line_of_business", "inception_date", F.lit(0).alias("loss_no")
    )
    losses = terms.withColumn(
        "loss_no", F.explode(F.sequence(F.lit(0), loss_count))
    ).where(F.col("loss_no") > 0)

    timing_columns = {
        "loss_offset_days": uniform("day", 0, TERM_DAYS).cast("int"),
        "report_lag_days": -F.log(uniform("lag"))
        * lob_param(lambda profile: profile.mean_lag),
    }
    dated = claims.apply_valuation_cutoff(
        claims.add_claim_dates(losses.withColumns(timing_columns)), valuation_date
    )
    sampled = claims.seasonal_weight(dated).where(
        uniform("season") < F.col("seasonal_weight")
    )
    projected = sampled.select(
        "policy_id", "loss_no", "line_of_business", "loss_date", "report_date"
    )
    policy_window = Window.partitionBy("policy_id").orderBy("loss_date", "loss_no")
    with_claim_no = projected.withColumn("claim_no", F.row_number().over(policy_window))
    with_claim_id = claims.assign_claim_ids(with_claim_no, ["policy_id", "claim_no"])

    normal = F.sqrt(-2 * F.log(uniform("radius"))) * F.cos(
        uniform("angle", 0, 2 * math.pi)
    )
    severity = F.exp(
        lob_param(lambda profile: profile.log_size)
        + lob_param(lambda profile: profile.log_spread) * normal
    )
    cat_factor = F.when(
        uniform("catastrophe") < CATASTROPHE_CHANCE,
        uniform("shock", *CATASTROPHE_FACTORS),
    ).otherwise(1)
    cumulative_percents = lob_param(
        lambda profile: list(itertools.accumulate(profile.causes.values()))
    )
    cause_index = inverse_cdf(cumulative_percents, uniform("cause", 0, 100))
    recovery_rate = F.when(
        uniform("recovers") < RECOVERY_CHANCE, uniform("recovery", *RECOVERY_RATES)
    )
    simulated_columns = {
        "incurred_loss": (severity * cat_factor).cast(MONEY),
        "cause_of_loss": lob_param(lambda profile: list(profile.causes))[cause_index],
        "closed": uniform("closure") < F.col("closure_score"),
        "paid_share": uniform("paid", *PAID_SHARES_WHILE_OPEN).cast("decimal(5,4)"),
        "recovery_rate": recovery_rate.cast("decimal(5,4)"),
        "claim_handler": business_key(
            uniform("handler", 0, NUM_HANDLERS), "Handler-", offset=1, width=2
        ),
        "loss_note": F.lit(None),
    }
    aged = claims.claim_ageing(with_claim_id, valuation_date)
    simulated = claims.apply_recovery(
        claims.split_paid_reserve(aged.withColumns(simulated_columns))
    )
    return simulated.select(
        *[F.col(field.name).cast(field.dataType) for field in input_schema("claims")],
        "claim_no"
    )


def _poisson_cdf(mean: float) -> list[float]:
    """Return the Poisson CDF at 0, 1, 2, ..., truncated at the resolution of a uniform draw."""
    pmf = [math.exp(-mean)]
    while len(pmf) <= mean or pmf[-1] > 2.0**-_DRAW_BITS:
        pmf.append(pmf[-1] * mean / len(pmf))
    return list(itertools.accumulate(pmf))
