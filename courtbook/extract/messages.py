"""Convert pages into keyed JSON messages in a single pass, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    current_timestamp,
    inline,
    lit,
    nullif,
    posexplode,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from courtbook.extract import games, profile, team
from courtbook.extract.pages import GOOD, filter_pages_by_kind, page_status, parse_pages
from courtbook.extract.tables import Fields, Section, alias_fields
from courtbook.functions.arrays import bind
from courtbook.functions.strict_json import WRITE_OPTIONS
from courtbook.schemas.messages import (
    GAME_FALLBACK_KEY,
    GAME_MESSAGE,
    PROFILE_MESSAGE,
    SCHEMA_VERSION,
    TEAM_MESSAGE,
    MessageKind,
)

# Dead-letter topic for pages that cannot be processed, separate from the league topics.
FAILED_PAGES_TOPIC = "league.page.failed"


def envelope_fields(schema_name: str) -> Fields:
    """Return the envelope shared by all messages; `scraped_at` defaults to the current time."""
    return {
        "schema": lit(schema_name),
        "schema_version": lit(SCHEMA_VERSION),
        "source_url": col("source_url"),
        "scraped_at": coalesce("scraped_at", current_timestamp()),
    }


def message_key(kind: MessageKind, message: Column) -> Column:
    """Build the key that routes all versions of an entity to the same broker partition."""

    def concat_fields(names: tuple[str, ...]) -> Column:
        return array_join(array(*[message[name] for name in names]), ":", "None")

    if kind is GAME_MESSAGE:
        return coalesce(message["game_id"], concat_fields(GAME_FALLBACK_KEY))
    return concat_fields(kind.key)


def _header_fields(kind: MessageKind, *page_columns: str) -> Fields:
    return {**envelope_fields(kind.name), **{name: col(name) for name in page_columns}}


def _team_messages() -> Column:
    def filter_by_scope(lines: Column, scope: str) -> Column:
        matching_lines = F.filter(lines, lambda line: line["scope"] == scope)
        return transform(matching_lines, lambda line: line.dropFields("scope"))

    def build_message(stat_lines: Column) -> Column:
        fields = {
            **_header_fields(TEAM_MESSAGE, "team_key", "gender", "season"),
            **team.team_header(),
            "record": team.team_record(),
            "roster": team.roster().as_array(),
            "schedule": team.schedule().as_array(),
            **{
                f"season_stats_{scope}": filter_by_scope(stat_lines, scope)
                for scope in team.STAT_SCOPES
            },
        }
        return struct(*alias_fields(fields))

    return array(bind(team.stat_lines().as_array(), build_message))


def _profile_messages() -> Column:
    fields = {
        **_header_fields(PROFILE_MESSAGE, "person_key", "gender"),
        "full_name": profile.player_name(),
        "bio": struct(*alias_fields(profile.player_bio())),
        "career": profile.career().as_array(),
        "season_stats": profile.stat_lines().as_array(),
    }
    return array(struct(*alias_fields(fields)))


def _game_messages() -> Column:
    section = games.games()
    header = _header_fields(GAME_MESSAGE, "gender", "season")
    return Section(section.rows, lambda row: {**header, **section.read(row)}).as_array()


# For each kind: the function that builds a page's message array, and the page parts it requires.
_BUILDERS = {
    TEAM_MESSAGE: (_team_messages, ("text", "tables")),
    PROFILE_MESSAGE: (_profile_messages, ("text", "text_lines", "bolds", "tables")),
    GAME_MESSAGE: (_game_messages, ("tables",)),
}


def build_messages(pages: DataFrame, kind: MessageKind) -> DataFrame:
    """Build messages of one kind as typed, nested rows, each with its source `page_id`."""
    builder, parts = _BUILDERS[kind]
    return parse_pages(filter_pages_by_kind(pages, kind), *parts).select(
        "page_id", inline(builder())
    )


def _encode_record(topic: str, key: Column, message: Column) -> Column:
    fields = {
        "topic": lit(topic),
        "msg_key": key,
        "payload": to_json(message, WRITE_OPTIONS),
    }
    return struct(*alias_fields(fields))


def encode_messages(pages: DataFrame) -> DataFrame:
    """Encode all messages from `pages` as `message_id`, `topic`, `msg_key` and JSON `payload`.

    A page that is missing, empty, of an unknown kind or unparseable instead produces a record on
    `FAILED_PAGES_TOPIC` with the failure `reason`.

    Ids depend only on the page and the message, so duplicates from task retries can be detected.
    """

    def encode_kind(kind: MessageKind) -> Column:
        builder, _ = _BUILDERS[kind]
        encoded = transform(
            builder(), lambda m: _encode_record(kind.topic, message_key(kind, m), m)
        )
        return when(col("kind") == kind.name, encoded)

    reason = coalesce(nullif(col("status"), lit(GOOD)), "error")
    failure_message = struct(
        *alias_fields(envelope_fields("failed_page")), "page_id", reason.alias("reason")
    )
    failure_records = array(
        _encode_record(FAILED_PAGES_TOPIC, col("source_url"), failure_message)
    )
    records = coalesce(
        when(reason.isNotNull(), failure_records), *map(encode_kind, _BUILDERS)
    )

    parts = dict.fromkeys(
        part for _, required_parts in _BUILDERS.values() for part in required_parts
    )
    parsed = parse_pages(pages.withColumn("status", page_status()), *parts)
    messages = parsed.select(
        "page_id", posexplode(records).alias("position", "message")
    )
    return messages.select(
        xxhash64("page_id", "position", "message.payload").alias("message_id"),
        "message.*",
    )
