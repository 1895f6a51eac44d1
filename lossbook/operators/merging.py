"""Join a change set to its target table in preparation for a merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.operators.frames import union_all
from lossbook.operators.skew import is_broadcastable
from lossbook.sources.workspace import materialize


def full_outer_join_changes(
    target: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Full outer join on a key that is unique on both sides; ``stored`` is true for rows present in ``target``.

    Spark cannot broadcast either side of a full outer join, so even a daily batch would shuffle the whole
    table. Small change sets use a broadcast left join instead, and rows with new keys are then appended.
    """
    flagged = target.withColumn("stored", F.lit(True))
    if not is_broadcastable(target):
        changes = materialize(changes)
        if is_broadcastable(changes):
            matched_keys = target.select(key).join(changes, key, "left_semi")
            return union_all(
                [
                    flagged.join(changes, key, "left"),
                    changes.join(matched_keys, key, "left_anti"),
                ]
            )
    return flagged.join(changes, key, "full")
