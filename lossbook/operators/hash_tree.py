"""Diff two snapshots of a table using a hash tree (Merkle tree) over key ranges.

Key hashes are split into ranges by their leading bits. Each node stores the row count, total amount and an
order-independent digest of its range. Two trees are compared top-down, descending only into mismatched nodes, and
only the rows of mismatched leaves are joined. Rows are stored sorted by range, so a small diff also skips most
Parquet pages.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from lossbook.functions.money import TOTAL
from lossbook.functions.values import sum_columns
from lossbook.operators.frames import union_all
from lossbook.sources.files import exists, join_path, path_fingerprint
from lossbook.sources.workspace import materialize, store

LEAF_ROWS = 64

# The root has 2**12 branches, and every other internal node has 2**6 children.
_BRANCH_BITS, _CHILD_BITS = 12, 6
_BRANCH = "_branch"
_DIGESTS = ("digest_1", "digest_2")


@dataclass(frozen=True)
class ComparisonSpec:
    """Settings for a snapshot diff: a unique, non-null ``key``, the ``columns`` to compare and an ``amount`` to sum.

    Strings are compared exactly and fractional values to the cent. Equality is null-safe.
    """

    key: str
    columns: Sequence[str]
    amount: str

    def compared(self, df: DataFrame) -> DataFrame:
        """Select the key and the compared columns, rounding fractional values to the cent."""
        fractional_cols = [
            name
            for name in self.columns
            if isinstance(df.schema[name].dataType, FractionalType)
        ]
        return df.select(self.key, *self.columns).withColumns(
            {name: F.col(name).cast(TOTAL) for name in fractional_cols}
        )

    def node(self, bits: int) -> Column:
        """Return a row's node id: the leading ``bits`` bits of its key hash."""
        return F.shiftrightunsigned(F.xxhash64(self.key), 64 - bits)


@dataclass(frozen=True)
class HashedTable:
    """A table snapshot and its hash tree, which has one row per prefix length (``bits``) and ``node``."""

    comparison: ComparisonSpec
    rows: DataFrame
    tree: DataFrame
    root: Row | None

    @classmethod
    def of(
        cls, spec: ComparisonSpec, df: DataFrame, leaf_rows: float = LEAF_ROWS
    ) -> "HashedTable":
        """Build the hash tree for a DataFrame. Only the leaf aggregates are shuffled."""
        tree = materialize(_tree(spec, df, leaf_rows))
        return cls._rooted(spec, df.withColumn(_BRANCH, spec.node(_BRANCH_BITS)), tree)

    @classmethod
    def save(
        cls,
        spec: ComparisonSpec,
        df: DataFrame,
        folder: str,
        name: str,
        leaf_rows: float = LEAF_ROWS,
    ) -> "HashedTable":
        """Write the full rows sorted by hash range, and write their hash tree alongside."""
        rebalanced = df.withColumn(_BRANCH, spec.node(_BRANCH_BITS)).hint(
            "rebalance", _BRANCH
        )
        stored = store(rebalanced.sortWithinPartitions(_BRANCH), folder, name)
        cache_key = F.lit(
            _tree_cache_key(spec, df.sparkSession, join_path(folder, name))
        )
        tree = _tree(spec, stored, leaf_rows).withColumn(
            "made_for", F.when(F.col("bits") == 0, cache_key)
        )
        return cls._rooted(
            spec,
            stored,
            store(tree.sortWithinPartitions("bits", "node"), folder, f"{name}_tree"),
        )

    @classmethod
    def load(
        cls, spec: ComparisonSpec, spark: SparkSession, folder: str, name: str
    ) -> "HashedTable | None":
        """Load a snapshot written by :meth:`save`, if any. Rebuilds the tree if the files or spec have changed."""
        path = join_path(folder, name)
        if not exists(spark, f"{path}_tree"):
            return None
        saved = cls._rooted(
            spec, spark.read.parquet(path), spark.read.parquet(f"{path}_tree")
        )
        is_current = saved.root is not None and saved.root.made_for == _tree_cache_key(
            spec, spark, path
        )
        return saved if is_current else cls.of(spec, saved.rows)

    @classmethod
    def _rooted(
        cls, spec: ComparisonSpec, df: DataFrame, tree: DataFrame
    ) -> "HashedTable":
        return cls(spec, df, tree, tree.where(F.col("bits") == 0).first())

    @property
    def totals(self) -> tuple:
        """The row count and total amount, read from the root node."""
        return (self.root.row_count, self.root.amount or 0) if self.root else (0, 0)


def get_mismatched_leaf_rows(old: HashedTable, new: HashedTable) -> list[DataFrame]:
    """Return, for each snapshot, the key and compared columns of the rows in mismatched leaves."""
    spec, snapshots = old.comparison, (old, new)
    leaf_bits = min(
        [snapshot.root.leaf_bits for snapshot in snapshots if snapshot.root],
        default=_BRANCH_BITS,
    )

    def find_mismatched_nodes(bits: int, parents: DataFrame | None) -> DataFrame:
        nodes = union_all(
            snapshot.tree.where(F.col("bits") == bits) for snapshot in snapshots
        )
        if parents is not None:
            is_child = F.shiftright("node", _CHILD_BITS) == F.col("parent")
            nodes = nodes.join(parents.toDF("parent"), is_child, "left_semi")
        digest_counts = nodes.groupBy("node", "row_count", *_DIGESTS).count()
        return digest_counts.where(F.col("count") == 1).select("node").distinct()

    nodes = materialize(find_mismatched_nodes(_BRANCH_BITS, None))
    # Safe to collect: there are at most 2**12 branch ids.
    branch_filter = f"{_BRANCH} IN ({', '.join(str(node) for (node,) in nodes.collect()) or 'NULL'})"
    for bits in range(_BRANCH_BITS + _CHILD_BITS, leaf_bits + 1, _CHILD_BITS):
        nodes = materialize(find_mismatched_nodes(bits, nodes))
    scans = [
        spec.compared(snapshot.rows.where(branch_filter)) for snapshot in snapshots
    ]
    if leaf_bits == _BRANCH_BITS:
        return scans
    return [
        scan.join(
            nodes.toDF("_leaf"), spec.node(leaf_bits) == F.col("_leaf"), "left_semi"
        )
        for scan in scans
    ]


def differences(old: HashedTable, new: HashedTable) -> DataFrame:
    """Return each ``row_key`` that differs, with its ``change`` type and its old and new amounts.

    For a changed row, ``values`` lists each differing ``column`` alphabetically, with both values as strings.
    """
    spec = old.comparison
    old_df, new_df = (
        df.select(F.col(spec.key).alias("row_key"), F.struct(*spec.columns).alias(side))
        for df, side in zip(get_mismatched_leaf_rows(old, new), ("old", "new"))
    )
    old_row, new_row = F.col("old"), F.col("new")

    def diff_column(name: str) -> Column:
        string_values = old_row[name].cast("string").alias("old_value"), new_row[
            name
        ].cast("string").alias("new_value")
        return F.when(
            ~old_row[name].eqNullSafe(new_row[name]),
            F.struct(F.lit(name).alias("column"), *string_values),
        )

    change_type = (
        F.when(old_row.isNull(), "added")
        .when(new_row.isNull(), "removed")
        .otherwise("changed")
    )
    column_diffs = F.array_compact(F.array(*map(diff_column, sorted(spec.columns))))
    mismatched = old_df.join(new_df, "row_key", "full").where(
        ~old_row.eqNullSafe(new_row)
    )
    return mismatched.select(
        "row_key",
        change_type.alias("change"),
        F.when(change_type == "changed", column_diffs).alias("values"),
        old_row[spec.amount].alias("old_amount"),
        new_row[spec.amount].alias("new_amount"),
    )


def _tree_cache_key(spec: ComparisonSpec, spark: SparkSession, path: str) -> str:
    return json.dumps(
        [spec.key, list(spec.columns), spec.amount, path_fingerprint(spark, path)[1:]]
    )


def _tree(spec: ComparisonSpec, df: DataFrame, leaf_rows: float) -> DataFrame:
    extra_bits = math.log2(max(df.count() / leaf_rows, 1)) - _BRANCH_BITS
    leaf_bits = _BRANCH_BITS + _CHILD_BITS * max(0, math.ceil(extra_bits / _CHILD_BITS))
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        spec.key,
        *spec.columns,
        *[F.col(name).isNull() for name in spec.columns],
    ]
    digests = [
        F.bit_xor(F.xxhash64(F.lit(name), *hash_inputs)).alias(name)
        for name in _DIGESTS
    ]
    by_leaf = spec.compared(df).groupBy(spec.node(leaf_bits).alias("leaf"))
    leaves = by_leaf.agg(
        F.count("*").alias("row_count"), F.sum(spec.amount).alias("amount"), *digests
    )

    levels = [0, *range(_BRANCH_BITS, leaf_bits + 1, _CHILD_BITS)]
    ancestors = {bits: F.shiftright("leaf", leaf_bits - bits) for bits in levels}
    ancestor_structs = [
        F.struct(F.lit(bits).alias("bits"), node.alias("node"))
        for bits, node in ancestors.items()
    ]
    by_node = leaves.select("*", F.inline(F.array(*ancestor_structs))).groupBy(
        "bits", "node"
    )
    nodes = by_node.agg(
        *sum_columns("row_count", "amount"),
        *[F.bit_xor(name).alias(name) for name in _DIGESTS],
    )
    return nodes.withColumn("leaf_bits", F.lit(leaf_bits))
