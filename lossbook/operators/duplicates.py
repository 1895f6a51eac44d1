"""Detect duplicate claims, where one loss was entered several times.

Two claims match if they share a policy and cause and are within the date and amount tolerances. A
duplicate group is a connected component of these matches. To avoid pairwise comparison, claims are
binned into grid cells of one day by one amount band as wide as the tolerance, so all claims in a cell
match. Two cells are compared using only their min and max amounts, and each cell has few neighbours.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.values import integer_divide
from lossbook.operators.components import connected_components
from lossbook.operators.skew import skew_join
from lossbook.sources.workspace import materialize

_CELL_KEYS = ["policy_id", "cause_of_loss", "day", "band"]

# Edges within this many amount bands share a partition, so most components can be collapsed locally.
_BANDS_PER_TASK = 256


def duplicate_claim_groups(
    claims: DataFrame, max_days: int = 2, max_euros: int = 100
) -> DataFrame:
    """Return one row per claim in a group of two or more, with the group's smallest claim id, size and total."""
    amount = F.col("incurred_loss")
    binned_claims = (
        claims.dropna(subset=["policy_id", "cause_of_loss", "loss_date"])
        .where(amount > 0)
        .withColumns(
            {
                "day": F.unix_date("loss_date"),
                "band": integer_divide(amount.cast("long"), max_euros),
            }
        )
        .select("claim_id", amount, *_CELL_KEYS)
    )
    candidates = materialize(_find_candidate_cells(binned_claims, max_days, max_euros))

    edges = candidates.withColumn("other", F.explode("linked"))
    partitioned_edges = edges.repartition(
        "policy_id", "cause_of_loss", integer_divide(F.col("band"), _BANDS_PER_TASK)
    )
    groups = connected_components(partitioned_edges).withColumnRenamed(
        "component", "group_id"
    )

    cells = materialize(candidates.drop("linked").distinct().join(groups, "node"))
    group_stats = cells.groupBy("group_id").agg(
        F.sum("size").alias("group_size"), F.sum("total").alias("group_incurred")
    )
    cells_with_stats = skew_join(
        cells, group_stats, "group_id", spread_by="node", how="inner"
    )
    members = skew_join(
        binned_claims, cells_with_stats, _CELL_KEYS, spread_by="claim_id", how="inner"
    )
    return members.select("claim_id", "group_id", "group_size", "group_incurred")


def _find_candidate_cells(
    binned_claims: DataFrame, max_days: int, max_euros: int
) -> DataFrame:
    """Return cells with several claims or a matching neighbour; ``linked`` lists the cell and its matches.

    A cell is identified by its smallest claim id, ``node``. It appears in two window partitions, one with
    the band below and one with the band above, so a window holds at most two cells per calendar day.
    """
    cells = binned_claims.groupBy(*_CELL_KEYS).agg(
        F.min("claim_id").alias("node"),
        F.count("*").alias("size"),
        F.sum("incurred_loss").alias("total"),
        F.min("incurred_loss").alias("least"),
        F.max("incurred_loss").alias("most"),
    )
    band_pairs = cells.withColumn(
        "lower_band", F.explode(F.array(F.col("band") - 1, F.col("band")))
    )
    window = Window.partitionBy("policy_id", "cause_of_loss", "lower_band").orderBy(
        "day"
    )
    neighbours = F.collect_list(F.struct("node", "least", "most")).over(
        window.rangeBetween(-max_days, max_days)
    )

    def is_within_tolerance(other: Column) -> Column:
        return (
            F.greatest(other.least - F.col("most"), F.col("least") - other.most)
            <= max_euros
        )

    linked = band_pairs.withColumn(
        "linked", F.filter(neighbours, is_within_tolerance).node
    )
    return linked.where((F.col("size") > 1) | (F.size("linked") > 1)).select(
        *_CELL_KEYS, "node", "size", "total", "linked"
    )
