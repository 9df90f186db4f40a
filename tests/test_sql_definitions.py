"""Check that every query with a SQL definition returns the same rows as that SQL in DuckDB."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from courtbook.definitions import all_queries, load_sql_definition
from courtbook.operators.execution import MAX_GROUP_ROWS_SETTING
from tests.support.ahead import prefetch_results
from tests.support.frames import connect_duckdb

QUERIES = {
    name: query for name, query in all_queries().items() if load_sql_definition(query)
}


@pytest.fixture(scope="module")
def sample_results(request, spark, small_data):
    yield from prefetch_results(
        request, lambda name: QUERIES[name](spark, small_data).toArrow()
    )


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_data):
    custom_session = spark.newSession()
    custom_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    custom_session.conf.set("spark.sql.ansi.enabled", "false")
    custom_session.conf.set(MAX_GROUP_ROWS_SETTING, "7")
    yield from prefetch_results(
        request, lambda name: QUERIES[name](custom_session, odd_data).toArrow()
    )


def normalize_decimal(value):
    if isinstance(value, dict):
        return normalize_decimal(list(value.values()))
    if isinstance(value, list | tuple):
        return [normalize_decimal(item) for item in value]
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return value.normalize() if isinstance(value, Decimal) else value


def split_exact_and_double_values(rows) -> tuple[list, list]:
    """Return the sorted row reprs with doubles masked, and those doubles in the same order."""
    split_rows = sorted(
        (
            repr([... if isinstance(value, float) else value for value in row]),
            [value for value in row if isinstance(value, float)],
        )
        for row in normalize_decimal(rows)
    )
    return [exact for exact, _ in split_rows], [
        value for _, doubles in split_rows for value in doubles
    ]


def assert_matches_sql_definition(query_name: str, result, data_folder: str) -> None:
    expected = connect_duckdb(data_folder).sql(load_sql_definition(QUERIES[query_name]))
    assert result.column_names == expected.columns
    actual_exact, actual_doubles = split_exact_and_double_values(result.to_pylist())
    expected_exact, expected_doubles = split_exact_and_double_values(
        expected.fetchall()
    )
    assert actual_exact and actual_exact == expected_exact
    assert actual_doubles == pytest.approx(expected_doubles, rel=1e-8)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_sample_data(sample_results, small_data, name):
    assert_matches_sql_definition(name, sample_results[name].result(), small_data)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_edge_cases_with_non_default_session_config(
    odd_results, odd_data, name
):
    assert_matches_sql_definition(name, odd_results[name].result(), odd_data)
