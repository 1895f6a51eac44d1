"""Top-k search over attribute combinations for the segments (pockets) with the most loss above the book's loss ratio.

The view is aggregated once into cells, one per combination of all attribute values. A breadth-first search then
refines the previous level's pockets by one more attribute value, using one join and one aggregation over the cells
per level. Two pruning rules keep the search space far smaller than the full cube:

- Prefix-preserving closure extension (Uno, Kiyomi and Arimura, 2004): a pocket is identified by all values its cells
  share, and is kept only if they were added in attribute order. Each set of policies is thus visited exactly once.
- Branch and bound: the total positive excess loss of a pocket's cells is an upper bound for any subset of it.
  A pocket is refined only while that bound is at least the k-th highest excess found so far.

Values are encoded as 64-bit hashes so that every step runs on numeric columns. Excess losses are ranked exactly.
"""

import functools
import logging
import operator
from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from lossbook.functions.money import TOTAL
from lossbook.functions.values import null_to_zero, sum_columns, totals
from lossbook.operators.frames import union_all
from lossbook.operators.metric_view import MetricView
from lossbook.operators.skew import skew_join
from lossbook.sources.workspace import materialize, materialize_steps

log = logging.getLogger(__name__)

_METRIC_COLUMNS = ("policy_count", "earned_premium", "incurred_loss")
_AMOUNT_COLUMNS = _METRIC_COLUMNS[1:]
# Bounds are summed as doubles, so inflate them by a margin well above the floating-point error.
_TOLERANCE_FACTOR = 1 + 1e-9
# Sentinel code: a null value in a cell, or an unconstrained attribute (one whose cells differ) in a pocket.
_OPEN = 0


class PocketSearchResult(NamedTuple):
    """The top pockets and the number of candidate pockets evaluated to find them."""

    pockets: DataFrame
    weighed: int


def find_pockets(
    view: MetricView, attributes: Sequence[str], k: int
) -> PocketSearchResult:
    """Find the ``k`` pockets with the highest positive ``excess_loss``, with their rank in ``position``.

    A pocket is the set of policies matching given non-null values in one or more attributes. Its row includes every
    value they share. Excess loss is incurred loss minus earned premium times the view's overall loss ratio. Ties are
    broken by the attributes in order, nulls last. No pockets are returned if total earned premium is zero.
    """
    candidate_counts = []

    def search() -> DataFrame:
        aggregated_df = view.query(_METRIC_COLUMNS, attributes)
        attribute_cols = aggregated_df.columns[: len(attributes)]
        cent_amounts = {
            name: (100 * null_to_zero(name)).cast("long") for name in _AMOUNT_COLUMNS
        }
        cells_df = materialize(
            aggregated_df.withColumns(
                {**cent_amounts, "cell": F.monotonically_increasing_id()}
            )
        )
        total_earned, total_incurred = cells_df.agg(*totals(*_AMOUNT_COLUMNS)).first()
        lattice = _Lattice(cells_df, attribute_cols, total_earned, total_incurred)

        level_dfs, top_excesses, threshold, frontier_df, masks = (
            [],
            [],
            Decimal(1),
            None,
            [0],
        )
        while masks:
            observation = Observation()
            candidates_df = lattice.narrowed(frontier_df, masks).observe(
                observation, F.count("*").alias("pockets")
            )
            level_df = materialize(
                candidates_df.where(
                    F.col("bound") * _TOLERANCE_FACTOR >= float(threshold)
                )
            )
            top_rows = level_df.select("excess").orderBy(F.desc("excess")).take(k)
            top_excesses = sorted(
                [*top_excesses, *[row.excess for row in top_rows]], reverse=True
            )[:k]
            threshold = max([threshold, *top_excesses[k - 1 :]])
            frontier_df = level_df.where(
                (F.col("bound") * _TOLERANCE_FACTOR >= float(threshold))
                & F.col("divisible")
            )
            # Collects at most one row per subset of the attributes.
            masks = [
                mask for (mask,) in frontier_df.select("mask").distinct().collect()
            ]
            level_dfs.append(level_df)
            candidate_counts.append(observation.get["pockets"])
        return _rank_pockets(
            view, lattice, union_all(level_dfs).where(F.col("excess") >= threshold), k
        )

    pockets_df = materialize_steps(view.rows.sparkSession, search)
    log.info("Pockets weighed, level by level: %s", candidate_counts)
    return PocketSearchResult(pockets_df, sum(candidate_counts))


class _Lattice(NamedTuple):
    """The search space: aggregated cells, with their total earned premium and incurred loss in cents."""

    cells: DataFrame
    names: Sequence[str]
    earned: int
    incurred: int

    def excess(self) -> Column:
        """Return the excess loss in cents, scaled by the absolute total earned premium to keep it an integer."""
        sign = (self.earned > 0) - (self.earned < 0)
        row_earned, row_incurred = (
            F.col(name).cast("decimal(19, 0)") for name in _AMOUNT_COLUMNS
        )
        return row_incurred * Decimal(sign * self.earned) - row_earned * Decimal(
            sign * self.incurred
        )

    def narrowed(
        self, frontier_df: DataFrame | None, masks: Sequence[int]
    ) -> DataFrame:
        """Refine each frontier pocket, or the whole book if there is no frontier, by fixing one more attribute.

        Each pocket has a ``key`` per attribute, a ``mask`` of fixed attributes, and the index of the ``last`` one fixed.
        """
        indices = range(len(self.names))
        codes, keys = ([f"{prefix}_{i}" for i in indices] for prefix in ("code", "key"))
        hashes = [
            F.when(F.col(name).isNull(), _OPEN).otherwise(F.xxhash64(name).bitwiseOR(1))
            for name in self.names
        ]
        bound = F.greatest(self.excess().cast("double"), F.lit(0.0))
        encoded_df = self.cells.select("cell", *_METRIC_COLUMNS, bound, *hashes).toDF(
            "cell", *_METRIC_COLUMNS, "bound", *codes
        )

        masked_keys = {
            key: F.when(_is_fixed(i), F.col(codes[i])).otherwise(_OPEN)
            for i, key in enumerate(keys)
        }
        members_df = encoded_df.withColumn(
            "mask", F.explode(F.lit(list(masks)))
        ).withColumns(masked_keys)
        if frontier_df is None:
            members_df = members_df.withColumn("last", F.lit(-1))
        else:
            # Include the mask in the join key to distinguish a null value from an unconstrained attribute.
            join_keys = ["mask", *keys]
            members_df = skew_join(
                members_df,
                frontier_df.select(*join_keys, "last"),
                join_keys,
                spread_by="cell",
                how="inner",
            )

        exploded_df = members_df.withColumn(
            "next", F.explode(F.sequence(F.col("last") + 1, F.lit(indices[-1])))
        )
        next_code = F.array(*codes)[F.col("next")]
        grouped = exploded_df.where(
            (next_code != _OPEN) & ~_is_fixed(F.col("next"))
        ).groupBy(*keys, "next", next_code)
        closure = [
            F.when(F.min(code) == F.max(code), F.min(code)).otherwise(_OPEN).alias(code)
            for code in codes
        ]
        pockets_df = grouped.agg(
            *closure,
            *sum_columns(*_METRIC_COLUMNS, "bound"),
            F.min("cell").alias("cell"),
            F.count("*").alias("cells"),
        )

        prefix_checks = [
            (F.col("next") <= i) | (F.col(codes[i]) == F.col(keys[i])) for i in indices
        ]
        return pockets_df.where(functools.reduce(operator.and_, prefix_checks)).select(
            *[F.col(code).alias(key) for code, key in zip(codes, keys)],
            sum(
                (F.col(code) != _OPEN).cast("long") * (1 << i)
                for i, code in enumerate(codes)
            ).alias("mask"),
            F.col("next").alias("last"),
            ((F.col("cells") > 1) & (F.col("next") < indices[-1])).alias("divisible"),
            self.excess().alias("excess"),
            "bound",
            "cell",
            *_METRIC_COLUMNS,
        )


def _is_fixed(attribute_index: int | Column) -> Column:
    return F.getbit("mask", F.lit(attribute_index)) == 1


def _rank_pockets(
    view: MetricView, lattice: _Lattice, pockets_df: DataFrame, k: int
) -> DataFrame:
    """Look up each pocket's attribute values from a representative cell and rank the top ``k``."""
    joined_df = skew_join(
        pockets_df,
        lattice.cells.drop(*_METRIC_COLUMNS),
        "cell",
        spread_by="mask",
        how="inner",
    )
    fixed_values = {
        name: F.when(_is_fixed(i), F.col(name)) for i, name in enumerate(lattice.names)
    }
    euro_amounts = {
        name: (F.col(name) * Decimal("0.01")).cast(TOTAL) for name in _AMOUNT_COLUMNS
    }
    order_by = [F.desc("excess"), *map(F.asc_nulls_last, lattice.names)]
    top_df = (
        joined_df.withColumns(fixed_values | euro_amounts).orderBy(*order_by).limit(k)
    )
    ranked_df = top_df.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )

    measures = view.definition.measures
    measure_exprs = [
        F.expr(measures[view.definition.measure(name)]).alias(name)
        for name in (*_METRIC_COLUMNS, "loss_ratio")
    ]
    excess = F.max("excess").cast("double") / float(100 * abs(lattice.earned or 1))
    return (
        ranked_df.groupBy("position", *lattice.names)
        .agg(*measure_exprs, excess.alias("excess_loss"))
        .orderBy("position")
    )
