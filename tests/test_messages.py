"""Tests for message decoding and monitoring. The malformed payloads are synthetic."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from courtbook.messages import history, monitor, queries
from courtbook.messages.decode import (
    get_latest_deliveries,
    explode_entries,
    with_envelope,
    with_fields,
)
from courtbook.schemas.messages import GAME_MESSAGE, PROFILE_MESSAGE, TEAM_MESSAGE
from courtbook.schemas.tables import TOPIC_MESSAGES
from tests.support.frames import (
    at,
    to_multiset,
    collect_dicts,
    connect_duckdb,
    make_df,
    get_executed_plan,
    collect_tuples,
)
from tests.support.messages import delivery, game, roster_entries, profile, team


def test_payload_must_be_a_single_well_formed_json_object(spark):
    malformed_payloads = [
        *[None, "", " ", "null", "5", '"text"', "[]", '[{"game_id": "G1"}]'],
        *[
            '{"game_id": "G1"',
            '{"game_id": "G1"} x',
            '{"game_id": "G1"}]',
            '{"game_id": "G1"},{}',
        ],
        *[
            '{"game_id": "G1"},null] junk',
            '{"game_id": "G1"},{"_end": ""}]',
            "{'game_id': 'G1'}",
            '{"game_id": "G1", "x": NaN}',
            '{"game_id": "G1", "x": [{"y": tru}]}',
        ],
    ]
    expected = {
        **dict.fromkeys(malformed_payloads, "unreadable"),
        **dict.fromkeys(
            ["{}", '{"game_id": null}', '{"game_id": 7}', '{"Game_Id": "G1"}'],
            "keyless",
        ),
        **dict.fromkeys(
            ['\n {"game_id":\n"G1", "new": [1, {}]} ', '{"game_id": ""}'], "valid"
        ),
    }
    messages_df = make_df(
        spark,
        TOPIC_MESSAGES,
        [delivery(GAME_MESSAGE.topic, payload) for payload in expected],
    )
    assert (
        dict(collect_tuples(with_envelope(messages_df), "payload", "status"))
        == expected
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    stats = [
        {"minutes": 10**11, "fg_pct": 5, "season": 2025},
        None,
        {"minutes": "7", "fg_pct": "x", "season": "s"},
    ]
    message = profile("p", full_name=["Al"], bio="none", career={}, season_stats=stats)
    message["payload"] = message["payload"].replace('"x"', "1e999")
    field_paths = [
        "full_name",
        "bio",
        "career",
        "person_key",
        *[f"season_stats.{name}" for name in stats[0]],
    ]
    decoded_df = with_fields(
        make_df(spark, TOPIC_MESSAGES, [message]), PROFILE_MESSAGE, field_paths
    )
    assert collect_dicts(decoded_df.drop(*TOPIC_MESSAGES.schema.names)) == [
        {
            **dict.fromkeys(["full_name", "bio", "career"]),
            "person_key": "p",
            "season_stats": [
                {"minutes": None, "fg_pct": 5.0, "season": None},
                None,
                {"minutes": None, "fg_pct": None, "season": "s"},
            ],
        }
    ]


@pytest.mark.parametrize(
    "junk",
    ["junk", 5, True, None, roster_entries("x"), json.dumps(*roster_entries("x"))],
)
def test_non_object_array_element_does_not_affect_other_elements(spark, junk):
    roster = [*roster_entries("a"), junk, *roster_entries('{b, "{')]
    message = team("Elm", roster=roster, schedule=[{"section": "x"}], league="NRTH")
    message["payload"] = message["payload"].replace(
        '"a"', '"a", "twice": 1, "twice": 2'
    )
    messages_df = make_df(spark, TOPIC_MESSAGES, [message])
    entries_df = explode_entries(messages_df, TEAM_MESSAGE, "roster", ["person_key"])
    assert collect_tuples(entries_df, "entry_no", "person_key") == [
        (0, "a"),
        (2, '{b, "{'),
    ]
    decoded_df = with_fields(messages_df, TEAM_MESSAGE, ["roster.person_key", "league"])
    assert collect_tuples(decoded_df, "roster", "league") == [
        ([roster[0], None, roster[2]], "NRTH")
    ]


def test_deduplication_groups_by_key_fields_and_orders_by_timestamp_then_payload(spark):
    latest_messages = [
        game("G1", scraped_at="2026-02-01T23:00:00-05:00", received_at=at(2)),
        game("G2", comment="b"),
        profile("b:c", gender="a"),
        profile("c", gender="a:b"),
    ]
    superseded = [
        game("G1", scraped_at="2026-02-02T01:00:00Z"),
        game("G1", scraped_at="zzz"),
        game("G2", comment="a"),
    ]
    latest_df = get_latest_deliveries(
        make_df(spark, TOPIC_MESSAGES, [*superseded, *latest_messages, *superseded])
    )
    assert dict(collect_tuples(latest_df, "message_id", "n_deliveries")) == {
        message["message_id"]: n for message, n in zip(latest_messages, [5, 3, 1, 1])
    }


def test_payload_is_parsed_once_and_partially_aggregated_before_shuffle(
    spark, tiny_data
):
    plan = get_executed_plan(queries.latest_message_per_key(spark, tiny_data))
    assert plan.count("from_json") == 1
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_max" in plan


def test_reverting_to_earlier_values_creates_a_new_version(spark):
    coach_by_day = {1: "A", 2: "A", 3: None, 4: "A"}
    messages = [
        team("Elm", scraped_at=at(day), head_coach=coach)
        for day, coach in coach_by_day.items()
    ]
    history_df = history.build_record_history(
        make_df(spark, TOPIC_MESSAGES, messages * 2)
    )
    assert to_multiset(
        history_df, "version_no", "valid_from", "valid_to", "head_coach", "n_scrapes"
    ) == to_multiset(
        [
            (1, at(1), at(3), "A", 2),
            (2, at(3), at(4), None, 1),
            (3, at(4), None, "A", 1),
        ]
    )


def test_roster_change_detection_ignores_empty_rosters(spark):
    roster_by_day = {
        1: roster_entries("a", "b"),
        2: [],
        3: roster_entries("b", "c", None, ""),
    }
    messages = [
        team("Elm", scraped_at=at(day), roster=roster)
        for day, roster in roster_by_day.items()
    ]
    changes_df = history.detect_roster_changes(make_df(spark, TOPIC_MESSAGES, messages))
    assert to_multiset(changes_df, "seen_at", "person_key", "move") == to_multiset(
        [(at(3), "a", "dropped"), (at(3), "c", "added")]
    )


def test_approx_distinct_keys_are_within_tolerance(spark, any_data):
    exact_counts = connect_duckdb(any_data).sql("""
        SELECT topic, coalesce(day, 'all'), count(*), count(DISTINCT msg_key)
        FROM (SELECT *, (received_at AT TIME ZONE 'UTC')::DATE::VARCHAR AS day FROM topic_messages)
        GROUP BY topic, ROLLUP (day)
    """)
    approx_counts = collect_tuples(queries.approx_distinct_keys(spark, any_data))
    pairs = zip(sorted(exact_counts.fetchall()), sorted(approx_counts), strict=True)
    for (*expected_group, n_keys), (*actual_group, estimate) in pairs:
        assert actual_group == expected_group and estimate == pytest.approx(
            n_keys, rel=0.03, abs=1
        )


def test_daily_sketches_merge_without_double_counting_keys(spark):
    keys_by_day = {1: [None], 2: ["", "a", "a"], 3: ["a", "b", None]}
    rows = [
        delivery("t", None, at(day), key)
        for day, keys in keys_by_day.items()
        for key in keys
    ]
    estimates_df = monitor.estimate_distinct_keys(
        monitor.build_daily_key_sketches(make_df(spark, TOPIC_MESSAGES, rows))
    )
    assert dict(collect_tuples(estimates_df, "period", "approx_keys")) == {
        "2026-02-01": 0,
        "2026-02-02": 2,
        "2026-02-03": 2,
        "all": 3,
    }


def test_hot_keys_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    key_col = (
        when(id_col % 3 == 0, "G0")
        .when(id_col % 300 == 1, "a\nb")
        .when(id_col % 1200 == 2, "mild")
    )
    messages_df = spark.range(300_000, numPartitions=5).select(
        lit("games").alias("topic"),
        key_col.otherwise(id_col.cast("string")).alias("msg_key"),
    )
    hot_keys = collect_tuples(monitor.find_hot_keys(messages_df))
    assert {key: count for _, key, count, _ in hot_keys} == pytest.approx(
        {"G0": 100_000, "a\nb": 1_000}, abs=150
    )
    assert {(topic, total) for topic, _, _, total in hot_keys} == {("games", 300_000)}


def test_hot_key_counts_are_exact_for_a_small_log(spark, any_data):
    keyed_messages = connect_duckdb(any_data).sql(
        "SELECT topic, msg_key FROM topic_messages WHERE msg_key NOTNULL"
    )
    counts = Counter(keyed_messages.fetchall())
    expected = [
        (*topic_key, n, counts.total())
        for topic_key, n in counts.items()
        if n >= 0.0015 * counts.total()
    ]
    assert to_multiset(queries.hot_message_keys(spark, any_data)) == to_multiset(
        expected
    )
