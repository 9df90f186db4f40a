"""Decode `topic` and `payload` into typed columns, for both batch and streaming DataFrames.

Decoding takes two steps to minimize deep parsing. `with_envelope` does a shallow parse of every
payload for its key and scrape time. `with_fields` and `explode_entries` then parse only the fields
that a job requests, usually from just the latest message per key.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from courtbook.functions import strict_json
from courtbook.functions.dates import parse_instant
from courtbook.operators.execution import with_column_once
from courtbook.operators.latest import latest_per_key
from courtbook.schemas.messages import (
    MESSAGE_KINDS,
    PROFILE_MESSAGE,
    TEAM_MESSAGE,
    MessageKind,
)
from courtbook.schemas.types import prune_schema

VALID = "valid"
KEYLESS = "keyless"
UNREADABLE = "unreadable"

# Versions of a key are ordered by scrape time (nulls first), with the payload as a tie-breaker.
VERSION_ORDER = ("scraped_at", "payload")


def by_topic(
    build_expr: Callable[[MessageKind], Column],
    kinds: Sequence[MessageKind] = MESSAGE_KINDS,
) -> Column:
    """Return `build_expr(kind)` for the message kind that matches each row's topic."""
    return coalesce(
        *[when(col("topic") == kind.topic, build_expr(kind)) for kind in kinds]
    )


def with_envelope(
    messages: DataFrame,
    kinds: Sequence[MessageKind] = MESSAGE_KINDS,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Filter to the topics of `kinds` and add `status`, `scraped_at` and the key fields.

    `status` is "unreadable" if the payload is not a single well-formed JSON object, "keyless" if a
    key field is null, and "valid" otherwise. `fields` lists additional top-level string or integer
    fields to parse in the same pass. Fields that are missing or have the wrong type are null.
    """
    field_map = {field.name: field for kind in kinds for field in kind.schema}
    key_fields = [name for kind in kinds for name in kind.key]
    names = list(dict.fromkeys([*key_fields, "scraped_at", *fields]))

    subscribed = messages.filter(col("topic").isin([kind.topic for kind in kinds]))
    probed = with_column_once(
        subscribed, "_probe", strict_json.probe_object(col("payload"), names)
    )
    envelope = strict_json.probed_fields(
        "_probe", StructType([field_map[name] for name in names])
    )

    def has_key(kind: MessageKind) -> Column:
        return reduce(operator.and_, map(isnotnull, kind.key))

    status = (
        when(col("_envelope").isNull(), UNREADABLE)
        .when(by_topic(has_key, kinds), VALID)
        .otherwise(KEYLESS)
    )
    return (
        with_column_once(probed, "_envelope", envelope)
        .select(*messages.columns, "_envelope", "_envelope.*")
        .withColumns({"scraped_at": parse_instant(col("scraped_at")), "status": status})
        .drop("_envelope")
    )


def with_natural_key(envelopes: DataFrame) -> DataFrame:
    """Add each valid message's key as an array (`natural_key`) and a delimited string (`key_text`).

    Only the array uniquely identifies a key, because a value may contain the delimiter.
    """
    key = when(col("status") == VALID, by_topic(lambda kind: array(*kind.key)))
    return envelopes.withColumns({"natural_key": key, "key_text": array_join(key, ":")})


def of_kind(keyed_messages: DataFrame, kind: MessageKind) -> DataFrame:
    """Filter to messages of `kind` and expand `natural_key` back into its key columns."""
    key_columns = [
        col("natural_key")[index].alias(name) for index, name in enumerate(kind.key)
    ]
    return keyed_messages.filter(col("topic") == kind.topic).select(
        *key_columns, *VERSION_ORDER
    )


def get_valid_messages(
    messages: DataFrame, kind: MessageKind, fields: Sequence[str] = ()
) -> DataFrame:
    """Return every parseable delivery of `kind` that has a complete key, with envelope columns."""
    return (
        with_envelope(messages, [kind], fields)
        .filter(col("status") == VALID)
        .drop("status")
    )


def newest_messages(messages: DataFrame, kind: MessageKind) -> DataFrame:
    """Return the key fields, `scraped_at` and `payload` of the latest valid message per key."""
    versions = get_valid_messages(messages, kind).select(*kind.key, *VERSION_ORDER)
    return latest_per_key(versions, kind.key, VERSION_ORDER)


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest valid delivery per topic and key, with the key's delivery count."""
    keys = ["key_text", "topic", "natural_key"]
    order_by = [*VERSION_ORDER, "message_id"]
    valid = with_natural_key(with_envelope(deliveries)).filter(col("status") == VALID)
    latest = latest_per_key(
        valid.select(*keys, *order_by), keys, order_by, count("*").alias("n_deliveries")
    )
    return latest.select(
        "message_id", "topic", "key_text", "scraped_at", "payload", "n_deliveries"
    )


def with_fields(
    messages: DataFrame, kind: MessageKind, paths: Sequence[str]
) -> DataFrame:
    """Add fields from parseable payloads, selected by dotted paths such as "record.overall.wins".

    The fields are null in rows whose `topic` does not match `kind`.
    """
    schema = prune_schema(kind.schema, paths)
    payload = col("payload")
    if "topic" in messages.columns:
        payload = when(col("topic") == kind.topic, payload)
    parsed = with_column_once(
        messages, "_body", strict_json.parse_object(payload, schema)
    )
    return parsed.select(
        *messages.columns, *strict_json.cast_parsed_fields("_body", schema)
    )


def explode_entries(
    messages: DataFrame, kind: MessageKind, array_field: str, fields: Sequence[str]
) -> DataFrame:
    """Explode `array_field` of parseable payloads into one row per object, with its `fields`.

    `entry_no` is the zero-based array index. Non-object elements are dropped but still count
    towards the index.
    """
    schema = prune_schema(kind.schema, [f"{array_field}.{name}" for name in fields])
    entry_type = schema[array_field].dataType.elementType
    columns = [name for name in messages.columns if name != "payload"]
    elements = strict_json.parse_object(col("payload"), schema)[array_field]
    exploded = messages.select(
        *columns, posexplode(elements).alias("entry_no", "_element")
    )
    parsed = with_column_once(
        exploded, "_entry", strict_json.parse_element("_element", entry_type)
    )
    entries = parsed.filter(col("_entry").isNotNull())
    return entries.select(
        *columns, "entry_no", *strict_json.cast_parsed_fields("_entry", entry_type)
    )


def extract_player_mentions(messages: DataFrame) -> DataFrame:
    """Return one row per player mention in a valid message.

    `on_roster` is true for a team roster entry and false for a player profile.
    """
    on_roster = col("topic") == TEAM_MESSAGE.topic
    valid = with_envelope(messages, [TEAM_MESSAGE, PROFILE_MESSAGE]).filter(
        col("status") == VALID
    )
    players = when(on_roster, col("roster.person_key")).otherwise(array("person_key"))
    mentions = with_fields(valid, TEAM_MESSAGE, ["roster.person_key"]).select(
        "gender",
        explode(players).alias("person_key"),
        "scraped_at",
        on_roster.alias("on_roster"),
    )
    return mentions.filter(col("person_key") != "")
