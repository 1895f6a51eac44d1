"""Cross-check every job that can be expressed in SQL against its reference query in DuckDB."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from lossbook import crosscheck
from lossbook.job import all_jobs
from tests.support import LARGE_SCALE_SETTINGS, assert_same_rows, physical_plan, run_sql

JOBS = all_jobs()
STATEMENTS = crosscheck.load_sql_statements()

# Spark session settings for each test book, keyed by fixture name.
BOOKS = {
    "sample_dir": {},
    "awkward_dir": {
        **LARGE_SCALE_SETTINGS,
        "spark.sql.session.timeZone": "Pacific/Auckland",
    },
    "empty_dir": {},
}

# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected jobs concurrently, since single-threaded query planning dominates on small tables."""

    def run_job(name, data_dir, settings):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        report = JOBS[name](session, data_dir)
        return physical_plan(report), report.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, book): pool.submit(
            run_job, name, request.getfixturevalue(book), BOOKS[book]
        )
        for name, book in ((case["name"], case["book"]) for case in cases)
        if book != "sample_dir" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("book", BOOKS)
def test_job_matches_reference_sql(runs, request, name, book):
    data_dir = request.getfixturevalue(book)
    plan, actual = runs[name, book].result()
    assert_same_rows(actual, run_sql(STATEMENTS[name], data_dir))
    assert actual.num_rows > 0 or book != "sample_dir"
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
