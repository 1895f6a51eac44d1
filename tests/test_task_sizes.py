"""Tests that the data each task holds of a stored book stays bounded. Claim notes are synthetic test data."""

import re
import time
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lossbook.book import Book
from lossbook.governance import gold
from lossbook.governance.amendments import replace_policy_rows
from lossbook.job import all_jobs
from lossbook.language import topics
from lossbook.operators import buckets
from lossbook.sources.catalog import Namespace, Replacement
from lossbook.sources.published import TableLayout
from tests.books import FIVE_POLICY_BOOK
from tests.support import assert_same_rows, rows_by_key, physical_plan

STORING_JOBS = [
    "amend_stored_book",
    "refresh_gold_tables",
    "publish_domain",
    "summarise_for_demand",
    "build_book",
    "run_catalog_reports",
    "certify_gold_tables",
    "enforce_book_rules",
    "publish_governed_layer",
    "answer_drilldown_questions",
]


def make_wide_rows(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "string(id) AS policy_id", "repeat('x', 30000) AS note"
    )


@pytest.fixture
def key_shuffles(spark, at_scale, configure, monkeypatch):
    """Record the partition counts of key-based shuffles on write or collect, with shuffle partitions set to two."""
    configure({"spark.sql.shuffle.partitions": "2"})
    pattern = re.compile(
        r"Exchange hashpartitioning\((?:\w*(?:customer|policy|claim|movement)_id|value)#.*?, (\d+)\), "
    )
    partition_counts = set()

    def spy_on(cls: type, method_name: str) -> None:
        original_method = getattr(cls, method_name)

        def spy(self, *args, **kwargs):
            partition_counts.update(
                map(
                    int,
                    pattern.findall(
                        physical_plan(self._df if cls is DataFrameWriter else self)
                    ),
                )
            )
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, spy)

    for method_name in ("save", "saveAsTable", "parquet"):
        spy_on(DataFrameWriter, method_name)
    spy_on(type(spark.range(0)), "collect")
    return partition_counts


@pytest.fixture
def four_bucket_dir(inputs, monkeypatch) -> str:
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 64 << 10)
    claims = [
        {**claim, "loss_note": "x" * 30_000} for claim in FIVE_POLICY_BOOK["claims"]
    ]
    return inputs(**{**FIVE_POLICY_BOOK, "claims": claims})


def test_bucket_count_scales_with_in_memory_size(spark):
    assert [
        buckets.bucket_count(make_wide_rows(spark, num_rows))
        for num_rows in (0, 50_000, 400_000)
    ] == [2, 8, 64]


@pytest.mark.parametrize("name", STORING_JOBS)
def test_highly_compressible_book_gets_enough_buckets(
    spark, inputs, target, monkeypatch, name
):
    # The uncompressed notes alone exceed two buckets of this size, while the compressed files fit in one.
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 64 << 10)
    claims = [
        {**claim, "loss_note": "x" * 30_000} for claim in FIVE_POLICY_BOOK["claims"]
    ]
    # run_catalog_reports only stores a book in its own schema, which it leaves as the current database.
    job_kwargs = {} if name == "run_catalog_reports" else target
    all_jobs()[name](
        spark, inputs(**{**FIVE_POLICY_BOOK, "claims": claims}), **job_kwargs
    )
    tables = (
        Namespace.open(spark, job_kwargs.get("schema", spark.catalog.currentDatabase()))
        .edition()
        .tables
    )
    assert [tables[table].layout.buckets for table in ("policies", "claims")] == [4, 4]


@pytest.mark.parametrize(
    "name",
    [
        "refresh_gold_tables",
        "publish_domain",
        "summarise_for_demand",
        "build_book",
        "run_catalog_reports",
        "certify_gold_tables",
        "publish_governed_layer",
        "answer_drilldown_questions",
    ],
)
def test_shuffle_partitions_match_bucket_count(
    spark, four_bucket_dir, target, key_shuffles, name
):
    all_jobs()[name](
        spark, four_bucket_dir, **({} if name == "run_catalog_reports" else target)
    ).collect()
    assert key_shuffles == {4}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_summary_shuffle_partitions_match_bucket_count(
    spark, four_bucket_dir, target, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    original_write = Replacement.write
    partition_counts = set()

    def spy_write(self, df, *args, **kwargs):
        partition_counts.update(
            re.findall(
                r"Exchange hashpartitioning\(.*?broker#.*?, (\d+)\), ",
                physical_plan(df),
            )
        )
        return original_write(self, df, *args, **kwargs)

    monkeypatch.setattr(Replacement, "write", spy_write)
    all_jobs()["summarise_for_demand"](spark, four_bucket_dir, **target)
    assert partition_counts == {"4"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_key_enforcement_shuffle_partitions_match_bucket_count(
    spark, four_bucket_dir, target, key_shuffles
):
    all_jobs()["build_book"](spark, four_bucket_dir, **target)
    key_shuffles.clear()
    all_jobs()["enforce_book_rules"](spark, four_bucket_dir, **target)
    assert key_shuffles == {4}


def test_strict_build_shuffle_partitions_match_bucket_count(
    spark, four_bucket_dir, target, key_shuffles
):
    all_jobs()["build_book"](spark, four_bucket_dir, strict=True, **target)
    assert key_shuffles == {4}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


@pytest.fixture
def fleet_book(spark, awkward_dir, target, at_scale) -> Namespace:
    """A stored book whose claims are skewed towards one hot policy."""
    all_jobs()["build_book"](spark, awkward_dir, buckets=4, **target)
    gold.store_table_metadata(namespace := Namespace.open(spark, **target))
    assert not namespace.read_table("claims").where(buckets.HOT_POLICY).isEmpty()
    return namespace


def assert_hot_claims_are_read_in_splits(df):
    scans = [
        line
        for line in physical_plan(df).splitlines()
        if re.search(r"FileScan parquet \S+claims", line)
    ]
    assert {
        "NOT (hot_policy" in scan for scan in scans if "Bucketed: true" in scan
    } == {True}


def test_validation_splits_hot_policy_claims_across_tasks(fleet_book):
    findings_df = gold.validate_tables(fleet_book, ["claims"])
    assert_hot_claims_are_read_in_splits(findings_df)
    claims_df, policies_df = map(fleet_book.read_table, ("claims", "policies"))
    orphans_df = claims_df.dropna(subset="policy_id").join(
        policies_df, "policy_id", "left_anti"
    )
    assert (
        rows_by_key(findings_df, "table_name")["claims"]["orphan_rows"]
        == orphans_df.count()
        > 0
    )


def test_topic_queries_split_hot_policy_claims_across_tasks(spark, fleet_book):
    def query_by_broker(book: Book, topic_name: str):
        available_topics = topics.build_topics(
            book.portfolio_view(), book.claims_view(), key_graph, book.valuation_date
        )
        view = next(
            topic for topic in available_topics if topic.name == topic_name
        ).view(["broker"])
        return view.query(["incurred_loss", "loss_ratio"], ["broker"])

    key_graph = gold.load_key_graph(fleet_book)
    for topic_name in (topics.STRIPPED, topics.POLICY_CALENDAR):
        bucketed_df = query_by_broker(
            Book.in_catalog(spark, fleet_book.schema), topic_name
        )
        assert_hot_claims_are_read_in_splits(bucketed_df)
        assert_same_rows(
            bucketed_df,
            query_by_broker(Book.open(spark, fleet_book.location), topic_name),
        )


def test_amendment_shuffle_partitions_scale_with_table_size(spark, at_scale):
    stored_df = make_wide_rows(spark, 400_000)
    changed_keys_df = spark.range(9).selectExpr("string(id) AS policy_id")
    amended_df = replace_policy_rows(
        stored_df, changed_keys_df, stored_df.limit(0), TableLayout()
    )
    assert set(
        re.findall(
            r"Exchange hashpartitioning\(policy_id#\d+, (\d+)\)",
            physical_plan(amended_df),
        )
    ) == {"64"}
    assert amended_df.count() == 400_000 - 9


def test_partitioned_write_does_not_buffer_entire_input(spark, target):
    output_dir = Path(target["location"])

    def generate_batches(_):
        """Yield rows for two years, then one row with the number of files opened before the input is exhausted."""
        for year in (2024, 2025, 2024, 2025):
            yield pa.record_batch({"year": [year] * 100_000, "files": [0] * 100_000})
        deadline = time.monotonic() + 30
        while (
            file_count := len(list(output_dir.rglob("part-*.parquet")))
        ) < 2 and time.monotonic() < deadline:
            time.sleep(0.1)
        yield pa.record_batch({"year": [2025], "files": [file_count]})

    namespace = Namespace.open(spark, **target)
    df = spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, "year long, files long"
    )
    assert namespace.write_table(df, "months", TableLayout(["year"])) == 400_001
    assert namespace.read_table("months").agg(F.max("files")).first()[0] == 2
