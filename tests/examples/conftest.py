import pytest

from courtbook.definitions import all_queries
from tests.support.frames import ALL_TABLES, to_multiset, write_archive


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that checks a query's result on the given tables, ignoring `skip` columns."""

    def assert_query_result(
        query: str, expected: list[tuple], skip: str = "", **tables: list
    ) -> None:
        data_dir = write_archive(
            tmp_path, {spec: tables.get(spec.name, []) for spec in ALL_TABLES}
        )
        assert to_multiset(
            all_queries()[query](spark, data_dir).drop(*skip.split())
        ) == to_multiset(expected)

    return assert_query_result
