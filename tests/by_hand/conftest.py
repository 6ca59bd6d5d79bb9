from concurrent.futures import ThreadPoolExecutor

import pytest

from chainloom.catalog import discover_queries
from tests.compare import records
from tests.made_up import write_extract


def pytest_generate_tests(metafunc):
    if "query" in metafunc.fixturenames:
        metafunc.parametrize("query", metafunc.module.EXPECTED)


@pytest.fixture(scope="module", autouse=True)
def nothing_is_small():
    """Disable size-based broadcasts to exercise the code paths used for large tables."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("chainloom.sources.files.has_small_files", lambda *args: False)
        yield


@pytest.fixture(scope="module")
def check(request, cluster_like, nothing_is_small, tmp_path_factory):
    """Yield a function asserting that a query on the module's ``TABLES`` matches ``EXPECTED``."""
    source_dir = write_extract(
        tmp_path_factory.mktemp("by-hand"), **request.module.TABLES
    )
    cases = request.module.EXPECTED

    def run_query(query):
        columns, _, condition = cases[query][0].partition(" WHERE ")
        df = discover_queries()[query](cluster_like, source_dir).filter(
            condition or "true"
        )
        return [tuple(row.values()) for row in records(df.select(columns.split()))]

    def assert_matches_expected(query):
        def to_approx(value):
            return (
                pytest.approx(value, rel=1e-4, abs=1e-9)
                if isinstance(value, float)
                else value
            )

        assert futures[query].result() == [
            tuple(map(to_approx, row)) for row in cases[query][1:]
        ]

    with ThreadPoolExecutor(6) as executor:
        futures = {query: executor.submit(run_query, query) for query in cases}
        yield assert_matches_expected
