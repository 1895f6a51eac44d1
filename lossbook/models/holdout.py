"""Train/holdout split for evaluating models on unseen claims."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Return whether a claim is in the deterministic 20% holdout set: ids ending in 0 or 5."""
    return F.col("claim_id").endswith("0") | F.col("claim_id").endswith("5")
