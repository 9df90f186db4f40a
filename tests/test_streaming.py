"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from dataclasses import replace

import pytest

from courtbook.definitions import load_sql_definition
from courtbook.schemas.tables import DIM_TEAM, FACT_GAME, TOPIC_MESSAGES
from courtbook.sources.archive import Archive
from courtbook.sources.broker import FolderBroker
from courtbook.sources.store import Store
from courtbook.streaming import backlog, decoding, games, lag, queries, sinks, standings
from tests.support import odd_league
from tests.support.frames import (
    at,
    to_multiset,
    connect_duckdb,
    make_df,
    collect_tuples,
)
from tests.support.messages import publish_deliveries, team


@pytest.fixture(scope="module")
def league():
    return odd_league.build()


@pytest.fixture(scope="module")
def archive(spark, odd_data):
    return Archive(spark, odd_data)


@pytest.fixture
def replay(spark, league, archive, tmp_path):
    """Replay the messages as three files over two runs, deleting the first run's commit log."""

    def assert_replay_matches_sql(query, start_stream, read_output):
        messages = league[TOPIC_MESSAGES][::-1]
        broker_dir = tmp_path / "broker"
        broker = FolderBroker(str(broker_dir), max_bytes_per_batch=1)
        publish_deliveries(broker_dir, messages[0::3])
        start_stream(broker.subscribe(spark)).awaitTermination()
        # Simulate a crash after the batch is written but before the checkpoint is committed.
        for commit_file in (tmp_path / "out/_progress/commits").iterdir():
            commit_file.unlink()
        publish_deliveries(broker_dir, messages[1::3])
        publish_deliveries(broker_dir, messages[2::3])
        stream = start_stream(broker.subscribe(spark))
        stream.awaitTermination()

        assert [progress.batchId for progress in stream.recentProgress] == [0, 1, 2]
        expected = connect_duckdb(archive.folder).sql(load_sql_definition(query))
        assert to_multiset(read_output(), *expected.columns) == to_multiset(
            expected.fetchall()
        )

    return assert_replay_matches_sql


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "out"))


def test_decoding_quarantines_invalid_payloads_unchanged(spark, league, replay, store):
    output_path = store.folder.path
    replay(
        queries.stream_decode_messages,
        lambda deliveries: decoding.start(deliveries, output_path, None),
        lambda: decoding.read(spark, output_path),
    )
    quarantined = to_multiset(
        decoding.read(spark, output_path).filter("status != 'valid'"),
        "message_id",
        "payload",
    )
    assert quarantined and quarantined <= to_multiset(
        [(m["message_id"], m["payload"]) for m in league[TOPIC_MESSAGES]]
    )


def test_game_upserts_compact_output_and_quarantine_invalid_messages(
    archive, replay, store, monkeypatch
):
    monkeypatch.setattr(games, "GAMES", replace(games.GAMES, max_folders=2))
    replay(
        queries.stream_upsert_games,
        lambda deliveries: games.start(
            deliveries, store, archive.read(FACT_GAME), None
        ),
        lambda: games.read(store),
    )
    assert len(store.paths("games")) <= 2
    assert store.manifest().number == 1 + 3
    assert set(to_multiset(games.QUARANTINE_LOG.read(store), "status")) == {
        ("unreadable",),
        ("keyless",),
        ("incomplete",),
    }


def test_live_standings(archive, replay, store):
    replay(
        queries.stream_live_standings,
        lambda deliveries: standings.start(
            deliveries, store, archive.read(DIM_TEAM), None
        ),
        lambda: standings.read(store),
    )


def test_batch_reranks_only_affected_divisions(spark, store, tmp_path):
    divisions = {"Ash": None, "Elm": None, "Fir": None, "Oak": "West"}
    teams = make_df(
        spark, DIM_TEAM, [(key, "MBB", "X", divisions[key], key) for key in divisions]
    )
    deliveries = FolderBroker(str(tmp_path / "broker")).subscribe(spark)

    def run_batch(day: int, **leagues: str | None) -> dict:
        messages = [
            team(key, league=leagues[key], scraped_at=at(day)) for key in leagues
        ]
        publish_deliveries(tmp_path / "broker", messages)
        standings.start(deliveries, store, teams, None).awaitTermination()
        return dict(
            collect_tuples(
                spark.read.parquet(store.paths("standings")[-1]), "team_key", "place"
            )
        )

    run_batch(1, Ash="NRTH", Elm="NRTH", Fir="STHN", Oak="NRTH")
    assert run_batch(2, Ash="STHN") == {"Elm": 1, "Ash": 1, "Fir": 2}
    assert run_batch(3, Ash=None) == {"Ash": None, "Fir": 1}
    assert run_batch(4, Elm="NRTH") == {"Elm": 1}
    places = to_multiset(standings.read(store), "team_key", "place")
    assert places == to_multiset([("Elm", 1), ("Fir", 1), ("Oak", 1)])


@pytest.mark.parametrize(
    ("query", "job"),
    [(queries.stream_delivery_lag, lag), (queries.stream_profile_backlog, backlog)],
)
def test_running_aggregates(replay, store, query, job):
    replay(
        query,
        lambda deliveries: job.start(deliveries, store, None),
        lambda: job.read(store),
    )


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, store):
    sinks.commit_batch(store, lambda batch: {}, spark.range(1), batch_id=5)
    with pytest.raises(RuntimeError, match="progress was lost"):
        sinks.commit_batch(store, lambda batch: {}, spark.range(1), batch_id=0)
