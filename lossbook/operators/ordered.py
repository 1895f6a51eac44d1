"""Order-dependent calculations that avoid sorting an entire table or hot key in a single task.

Long sequences are range-partitioned into consecutive slices. Each slice is processed independently,
and one summary row per slice propagates state across slice boundaries. The slices are materialized
because Spark resamples the range bounds each time it evaluates the plan.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lossbook.functions.values import null_to_zero
from lossbook.operators.frames import null_safe_join
from lossbook.operators.skew import key_hash, find_hot_keys, is_broadcastable
from lossbook.sources.workspace import materialize

_SLICE = "_slice"


def add_dense_index(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index. ``order_by`` must uniquely identify each row."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # monotonically_increasing_id is consecutive within a partition.
    id_cols = {
        _SLICE: F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sliced_df = materialize(sorted_df.withColumns(id_cols))
    slice_stats_df = sliced_df.groupBy(_SLICE).agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    preceding_count = F.sum("size").over(Window.orderBy(_SLICE)) - F.col("size")
    # Safe to broadcast: one row per shuffle partition.
    offsets_df = F.broadcast(
        slice_stats_df.select(
            _SLICE, (preceding_count - F.col("first")).alias("_shift")
        )
    )
    return sliced_df.join(offsets_df, _SLICE).select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(index_col)
    )


@dataclass(frozen=True)
class Scan:
    """A window calculation that can be computed per slice and then merged.

    Attributes:
        within: Computes the local result over one ordered window.
        summarise: Aggregates a slice into a summary value, given the sort key.
        across: Computes the value carried into a slice from the ordered summaries.
        combine: Merges the local result and the carried value into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summarise: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> Scan:
    """Build a scan for the cumulative sum of a non-null column, including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summarise=lambda _: F.sum(value),
        across=lambda subtotal, window: F.sum(subtotal).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=lambda local, carry: local + null_to_zero(carry),
    )


def sequence_sum(value: Column) -> Scan:
    """Build a scan for the sum of a column over the entire sequence."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Scan(
        within=lambda window: F.sum(value).over(window.rowsBetween(*unbounded_frame)),
        summarise=lambda _: F.sum(value),
        across=lambda subtotal, window: F.sum(subtotal).over(
            window.rowsBetween(*unbounded_frame)
        ),
        combine=lambda _, carry: carry,
    )


def previous(value: Column) -> Scan:
    """Build a scan for the lag of a non-null column. The result is null for the first row."""
    return Scan(
        within=lambda window: F.lag(value).over(window),
        summarise=lambda sort_key: F.max_by(value, sort_key),
        across=lambda last_value, window: F.lag(last_value).over(window),
        combine=F.coalesce,
    )


def lead_value(value: Column) -> Scan:
    """Build a scan for the lead of a non-null column. The result is null for the last row."""
    return Scan(
        within=lambda window: F.lead(value).over(window),
        summarise=lambda sort_key: F.min_by(value, sort_key),
        across=lambda first_value, window: F.lead(first_value).over(window),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class Sequences:
    """A DataFrame treated as one ordered sequence per key.

    Non-skewed keys are in ``whole`` and use a regular window. Any hot keys are range-partitioned in ``sliced``.
    """

    key: str
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        probe: DataFrame | None = None,
    ) -> "Sequences":
        """Build one sequence per key. ``order_by`` must uniquely identify each row within its key.

        ``probe`` is an optional, cheaper DataFrame with the same key distribution, used to detect hot keys.
        """
        probe = df if probe is None else probe
        hot_keys = {} if is_broadcastable(probe) else find_hot_keys(probe, [key])
        if not hot_keys:
            return cls(key, order_by, df)
        is_hot = key_hash([key]).isin(*hot_keys)
        partitioned_df = df.where(is_hot).repartitionByRange(key, *order_by)
        sliced_df = materialize(
            partitioned_df.withColumn(_SLICE, F.spark_partition_id())
        )
        return cls(key, order_by, df.where(~is_hot), sliced_df)

    def scan(self, **scans: Scan) -> "Sequences":
        """Add one column per scan."""
        key_window = Window.partitionBy(self.key).orderBy(*self.order)
        unsliced_df = self.whole.withColumns(
            {name: scan.within(key_window) for name, scan in scans.items()}
        )
        return replace(
            self,
            whole=unsliced_df,
            sliced=None if self.sliced is None else self._scan_slices(scans),
        )

    def where(self, condition: Column) -> "Sequences":
        """Filter the rows of each sequence, preserving their order."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced_df)

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including the columns added by scans."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(_SLICE))
        )

    def _scan_slices(self, scans: dict[str, Scan]) -> DataFrame:
        keys = [self.key, _SLICE]
        slice_window = Window.partitionBy(*keys).orderBy(*self.order)
        summary_window = Window.partitionBy(self.key).orderBy(_SLICE)
        sort_key = F.struct(*self.order)

        summary_df = self.sliced.groupBy(*keys).agg(
            *[s.summarise(sort_key).alias(n) for n, s in scans.items()]
        )
        carry = F.struct(
            *[s.across(F.col(n), summary_window).alias(n) for n, s in scans.items()]
        )
        # Safe to broadcast: at most one row per shuffle partition, plus one per hot key.
        carry_df = F.broadcast(summary_df.select(*keys, carry.alias("_carried")))

        local_df = self.sliced.withColumns(
            {n: s.within(slice_window) for n, s in scans.items()}
        )
        combined_cols = {
            n: s.combine(F.col(n), F.col("_carried")[n]) for n, s in scans.items()
        }
        return (
            null_safe_join(local_df, carry_df, keys)
            .withColumns(combined_cols)
            .drop("_carried")
        )
