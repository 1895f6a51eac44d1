"""Check that skew-aware operators match standard Spark results and distribute hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lossbook.operators.merging import full_outer_join_changes
from lossbook.operators.ordered import (
    Sequences,
    add_dense_index,
    lead_value,
    previous,
    running_sum,
    sequence_sum,
)
from lossbook.operators.quality import check_foreign_key, check_primary_key
from lossbook.operators.skew import broadcast_if_small, find_hot_keys, skew_join
from tests.support import assert_same_rows, physical_plan

ROWS = 6_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows on one key, a sixth on null, and the rest spread evenly."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 499).cast("string")
    return spark.range(ROWS, numPartitions=5).select(
        "id", key.alias("key"), (F.hash("id") % 9).alias("value")
    )


@pytest.fixture
def dimension(spark):
    return spark.range(400).select(
        F.col("id").cast("string").alias("key"), (F.col("id") * 2).alias("twice")
    )


def test_find_hot_keys_returns_only_skewed_keys(facts, at_scale):
    split_counts = list(find_hot_keys(facts, ["key"]).values())
    assert len(split_counts) == 2
    assert split_counts[0] > split_counts[1] > 1
    assert find_hot_keys(facts, ["id"]) == {}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(facts, dimension, at_scale, how):
    non_unique_dimension = dimension.union(
        dimension.withColumn("twice", -F.col("twice"))
    )
    joined = skew_join(facts, non_unique_dimension, "key", spread_by="id", how=how)
    assert_same_rows(
        joined, facts.join(non_unique_dimension, "key", how).select(*joined.columns)
    )


def test_skew_join_distributes_hot_key_across_partitions(
    facts, dimension, at_scale, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})

    def get_max_partition_rows(joined):
        return max(
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        )

    assert get_max_partition_rows(facts.join(dimension, "key", "left")) > ROWS / 3
    assert (
        get_max_partition_rows(skew_join(facts, dimension, "key", spread_by="id"))
        < ROWS / 5
    )


def test_broadcast_if_small_respects_row_limit(facts, dimension, at_scale):
    for max_rows, expect_broadcast in [(400, True), (399, False)]:
        joined = facts.join(broadcast_if_small(dimension, max_rows), "key")
        assert ("BroadcastHashJoin" in physical_plan(joined)) is expect_broadcast
        assert_same_rows(joined, facts.join(dimension, "key"))


def test_foreign_key_check_on_small_child_table_avoids_shuffling_parent(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    orphans = check_foreign_key(spark.range(-2, 3), spark.range(ROWS), ["id"])
    assert "LeftSemi, BuildRight" in physical_plan(orphans)
    assert sorted(orphans.collect()) == [(-2, 1), (-1, 1)]


def test_small_change_set_is_merged_without_shuffling_the_table(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20000"})
    table = spark.range(ROWS)
    changes = spark.range(-2, 3).withColumn("change", F.col("id") * 2)
    merged = full_outer_join_changes(table, changes, "id")
    assert "FullOuter" not in physical_plan(merged)
    assert_same_rows(
        merged, table.withColumn("stored", F.lit(True)).join(changes, "id", "full")
    )


def test_primary_key_check_with_few_duplicates_avoids_shuffling_full_rows(
    facts, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20000"})
    duplicates = facts.where("id < 2").withColumn("value", F.col("value") + F.col("id"))
    violations = check_primary_key(facts.union(duplicates), ["id"])
    assert "LeftSemi, BuildRight" in physical_plan(violations)
    assert sorted(violations.collect()) == [(0, 2, 1), (1, 2, 2)]


def test_dense_index_matches_global_row_number(facts):
    expected = facts.withColumn(
        "number", F.row_number().over(Window.orderBy("key", "id")).cast("long") - 1
    )
    assert_same_rows(add_dense_index(facts, ["key", "id"], "number"), expected)
    assert_same_rows(
        add_dense_index(facts.repartition(3), ["key", "id"], "number"), expected
    )


def test_sliced_scans_match_window_functions(facts, at_scale):
    value = F.col("value")
    scans = {
        "run": running_sum(value),
        "all": sequence_sum(value),
        "lag": previous(value),
        "lead": lead_value(value),
    }

    def add_window_columns(df):
        ordered_window = Window.partitionBy("key").orderBy("id")
        expressions = [
            F.sum(value).over(ordered_window),
            F.sum(value).over(Window.partitionBy("key")),
        ]
        expressions += [
            F.lag(value).over(ordered_window),
            F.lead(value).over(ordered_window),
        ]
        return df.withColumns(dict(zip(scans, expressions, strict=True)))

    sequences = Sequences.of(facts, "key", ["id"])
    assert sequences.sliced.count() > ROWS / 2
    assert_same_rows(sequences.scan(**scans).rows(), add_window_columns(facts))

    # This filter empties the middle slices, so scan state must carry across them.
    is_head_or_tail = ~F.col("id").between(500, 5_500)
    assert_same_rows(
        sequences.where(is_head_or_tail).scan(**scans).rows(),
        add_window_columns(facts.where(is_head_or_tail)),
    )
