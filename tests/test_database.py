"""Tests for JDBC writes and upserts against an embedded Derby database."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from courtbook.curate import queries as loads
from courtbook.schemas.tables import (
    DIM_PLAYER,
    DIM_SEASON,
    DIM_TEAM,
    FACT_TEAM_SEASON,
)
from courtbook.sources.database import SETTINGS_PREFIX, Database
from tests.support.frames import at, to_multiset, make_df, settings

TABLE_SCHEMA = "id string, name string, since int"


@pytest.fixture
def database(spark):
    database = Database.for_trial(spark)
    database.create_keyed(
        make_df(spark, TABLE_SCHEMA, [("a", "Al", 1), ("b", "Bo", 1)]), "people", ["id"]
    )
    return database


def test_overwrite_replaces_rows_and_append_adds_rows(spark, database):
    database.write(
        make_df(spark, TABLE_SCHEMA, [("c", "", None)]), "people", "overwrite", ["id"]
    )
    database.write(make_df(spark, TABLE_SCHEMA, [("d", "é " * 30_000, 2)]), "people")
    assert to_multiset(database.read_table("people", "id")) == to_multiset(
        [("c", "", None), ("d", "é " * 30_000, 2)]
    )
    assert database.index_names("people") == {"people_key"}


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    original_jdbc, modes = DataFrameWriter.jdbc, []

    def duplicate_first_write(writer, url, table, mode, properties):
        modes.append(mode)
        original_jdbc(writer, url, table, mode, properties)
        if len(modes) == 1:
            original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database.write(
        make_df(spark, TABLE_SCHEMA, [("c", "Cy", 2)]), "people", "append", ["id"]
    )
    assert to_multiset(database.read_table("people", "id"), "id") == to_multiset(
        [("a",), ("b",), ("c",)]
    )


def test_upsert_matches_exact_keys_and_is_idempotent_with_stale_staging_table(
    spark, database
):
    database.write(make_df(spark, "other int", [(1,)]), "people_stage")
    for _ in range(2):
        database.upsert(
            make_df(spark, TABLE_SCHEMA, [("a", None, 9), ("b ", "New", 9)]),
            "people",
            ["id"],
            ["since"],
        )
        assert to_multiset(database.read_table("people", "id")) == to_multiset(
            [("a", None, 1), ("b", "Bo", 1), ("b ", "New", 9)]
        )
    assert database.has_table("people") and not database.has_table("people_stage")


@pytest.mark.parametrize(
    ("rows", "error"),
    [
        ([("a", "x", 5), ("z", "x", 2**40)], Py4JJavaError),
        ([("z", "x", 1), ("z", "y", 1)], ValueError),
    ],
    ids=["too large", "repeated key"],
)
def test_failed_upsert_leaves_table_unchanged(spark, database, rows, error):
    with pytest.raises(error):
        database.upsert(
            make_df(spark, "id string, name string, since bigint", rows),
            "people",
            ["id"],
        )
    assert to_multiset(database.read_table("people", "id")) == to_multiset(
        [("a", "Al", 1), ("b", "Bo", 1)]
    )


@pytest.mark.parametrize("column", ["id", "since"])
def test_partitioned_read_of_large_table_returns_all_rows(spark, database, column):
    rows = [(f"o'{n // 2}", None, n if n % 9 else None) for n in range(7000)]
    database.write(make_df(spark, TABLE_SCHEMA, rows), "many", keys=["id"])
    result_df = database.read_table("many", column)
    assert result_df.rdd.getNumPartitions() > 2 and to_multiset(
        result_df
    ) == to_multiset(rows)


@pytest.mark.parametrize(
    ("table", "mode"), [("x; DROP TABLE people", "append"), ("people", "ignore")]
)
def test_rejects_invalid_table_names_and_write_modes(spark, database, table, mode):
    with pytest.raises(ValueError):
        database.write(make_df(spark, TABLE_SCHEMA, []), table, mode)


def test_connection_uses_spark_config_and_repr_hides_password(spark):
    # Dummy URL and credentials for this test.
    config = {
        "url": "jdbc:postgresql://db.example/league",
        "user": "loader",
        "password": "not-real",
    }
    with settings(
        spark, {SETTINGS_PREFIX + key: value for key, value in config.items()}
    ):
        database = Database.for_trial(spark)
    assert {
        "url": database.url,
        **database.properties,
    } == config and "not-real" not in repr(database)
    with pytest.raises(RuntimeError, match="database.url"):
        Database.from_settings(spark)
