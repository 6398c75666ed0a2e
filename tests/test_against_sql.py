"""Check that every job with a reference SQL query returns the same schema and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    DISABLE_COALESCING,
    assert_matches_sql,
    bind_sample_arguments,
    get_sample_dir,
)
from tillwatch import cli, crosscheck

JOBS = {
    name: job for name, job in cli.discover_jobs().items() if name in crosscheck.names()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, as one job on small tables leaves most cores idle."""
    data_dirs = {
        "sample": get_sample_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def compare(name: str, tables: str) -> None:
        session = spark.newSession()
        if tables == "awkward":
            session.conf.set(*DISABLE_COALESCING)
        result_df = bind_sample_arguments(JOBS[name])(session, data_dirs[tables])
        sql = crosscheck.load_sql(name)
        assert_matches_sql(
            result_df, sql, data_dirs[tables], may_be_empty=tables == "empty"
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()
