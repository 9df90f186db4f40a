"""Builders for synthetic topic messages and their delivery records."""

import json
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

from courtbook.schemas.messages import (
    GAME_MESSAGE,
    PROFILE_MESSAGE,
    TEAM_MESSAGE,
    MessageKind,
)
from courtbook.schemas.tables import TOPIC_MESSAGES
from tests.support.frames import arrow_table, at

SEASON = "2025-26"

_message_ids = count(1)


def delivery(
    topic: str, payload: str | None, received_at: datetime = at(20), msg_key="k"
) -> dict:
    return {
        "message_id": next(_message_ids),
        "topic": topic,
        "msg_key": msg_key,
        "payload": payload,
        "received_at": received_at,
    }


def _message(kind: MessageKind, fields: dict) -> dict:
    received_at = fields.pop("received_at", at(20))
    payload = {
        "schema": kind.name,
        "schema_version": 1,
        "scraped_at": at(1),
        "gender": "MBB",
    }
    return delivery(
        kind.topic,
        json.dumps(payload | fields, default=datetime.isoformat),
        received_at,
    )


def team(team_key: str | None, **fields) -> dict:
    return _message(TEAM_MESSAGE, {"team_key": team_key, "season": SEASON, **fields})


def profile(person_key: str | None, **fields) -> dict:
    return _message(
        PROFILE_MESSAGE, {"person_key": person_key, "full_name": "Al Bo", **fields}
    )


def game(game_id: str | None, **fields) -> dict:
    return _message(GAME_MESSAGE, {"game_id": game_id, "season": SEASON, **fields})


def roster_entries(*person_keys: str | None) -> list[dict]:
    """Build roster entries with only `person_key` set."""
    return [{"person_key": key} for key in person_keys]


def line(
    season: str | None = SEASON, stat_type: str | None = "regular", **stats
) -> dict:
    return {"season": season, "stat_type": stat_type, **stats}


def publish_deliveries(broker_dir: Path, deliveries: list[dict]) -> None:
    """Write deliveries to a new Parquet file in the directory that simulates the broker."""
    broker_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(TOPIC_MESSAGES.schema, deliveries),
        broker_dir / f"{next(_message_ids)}.parquet",
    )
