"""Tests for the trust report on externally written Parquet tables."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lossbook.basis import VALUATION_DATE
from lossbook.governance.domain import trust_report
from lossbook.sources.catalog import Namespace
from lossbook.sources.inputs import read_input

DAYS = [[date(2020, 1, 1), None, date(2025, 12, 24)], [date(2023, 5, 6)]]


@pytest.fixture
def extent_of(spark, target, empty_dir):
    def get_table_stats(table_dir):
        namespace = Namespace.open(spark, **target)
        spark.sql(
            f"CREATE TABLE {namespace.qualified('customers')} USING parquet LOCATION '{table_dir}'"
        )
        return trust_report(
            namespace, read_input(spark, empty_dir, "glossary"), VALUATION_DATE
        ).first()[3:6]

    return get_table_stats


def written(table_dir, dates_per_file, **options):
    table_dir.mkdir()
    for index, dates in enumerate(dates_per_file):
        pq.write_table(
            pa.table({"customer_since": pa.array(dates, "date32")}),
            table_dir / f"{index}.parquet",
            **options,
        )
    return table_dir


def test_row_count_and_freshness_are_read_from_footers_only(extent_of, tmp_path):
    table_dir = written(tmp_path / "customers", DAYS)
    for file in table_dir.iterdir():
        # Deliberately corrupt the data pages so that any scan of them fails.
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4] + bytes(footer_offset - 4) + content[footer_offset:]
        )
    assert extent_of(table_dir) == (4, date(2025, 12, 24), 7)


@pytest.mark.parametrize(
    ("files", "statistics"), [(DAYS, False), ([DAYS[0], [None]], True)]
)
def test_falls_back_to_scan_when_footer_statistics_are_missing(
    extent_of, tmp_path, files, statistics
):
    assert extent_of(
        written(tmp_path / "customers", files, write_statistics=statistics)
    ) == (4, date(2025, 12, 24), 7)
