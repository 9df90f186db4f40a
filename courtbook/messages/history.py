"""Change history of teams and games across scrapes, derived from the full message log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bool_and,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from courtbook.curate.snapshots import with_team_record
from courtbook.league import TEAM_SEASON_KEY
from courtbook.messages.decode import (
    UNREADABLE,
    VERSION_ORDER,
    get_valid_messages,
    with_envelope,
    with_fields,
)
from courtbook.operators.latest import latest_per_key
from courtbook.operators.ordered import OrderedGroups
from courtbook.schemas.messages import GAME_FALLBACK_KEY, GAME_MESSAGE, TEAM_MESSAGE
from courtbook.sources.workspace import materialize

_TRACKED_RECORD_COLUMNS = (
    "head_coach",
    "conf_wins",
    "conf_losses",
    "overall_wins",
    "overall_losses",
)
_GAME_RESULT_COLUMNS = (
    "winner_display",
    "loser_display",
    "winner_score",
    "loser_score",
)


def _deduplicate_scrapes(
    messages: DataFrame, keys: Sequence[str], *columns: Column
) -> DataFrame:
    """Keep one message per key and non-null scrape time, breaking ties by the greatest payload."""
    scrapes = messages.filter(col("scraped_at").isNotNull()).select(
        *keys, *VERSION_ORDER, *columns
    )
    return latest_per_key(scrapes, [*keys, "scraped_at"], ["payload"])


def _order_by_scrape_time(scrapes: DataFrame, keys: Sequence[str]) -> OrderedGroups:
    """Order each key's `state` by scrape time, materializing it so it is parsed only once."""
    states = materialize(scrapes.select(*keys, "scraped_at", "state"), "scrapes")
    return OrderedGroups.of(states, keys, ["scraped_at"])


def build_record_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each team's coach and win-loss record.

    The current version has a null `valid_to`.
    """
    teams = _deduplicate_scrapes(
        get_valid_messages(messages, TEAM_MESSAGE), TEAM_SEASON_KEY
    )
    records = with_team_record(teams).withColumn(
        "state", struct(*_TRACKED_RECORD_COLUMNS)
    )
    state = col("state")
    scrapes = (
        _order_by_scrape_time(records, TEAM_SEASON_KEY)
        .with_previous("state_before", state)
        .with_next("next_scraped_at", col("scraped_at"))
        .with_running_count("version_no", ~state.eqNullSafe(col("state_before")))
    )
    return scrapes.rows.groupBy(*TEAM_SEASON_KEY, "version_no").agg(
        F.min("scraped_at").alias("valid_from"),
        max_by("next_scraped_at", "scraped_at").alias("valid_to"),
        *[any_value(state[name]).alias(name) for name in _TRACKED_RECORD_COLUMNS],
        count("*").alias("n_scrapes"),
    )


def detect_roster_changes(messages: DataFrame) -> DataFrame:
    """Detect players added, dropped or renumbered between consecutive scrapes of a roster.

    Empty rosters are skipped because they indicate a parsing failure, not that every player left.
    """
    teams = with_fields(
        get_valid_messages(messages, TEAM_MESSAGE),
        TEAM_MESSAGE,
        ["roster.person_key", "roster.jersey_number"],
    )
    scraped_at = col("scraped_at")
    roster = col("roster")
    rosters = _deduplicate_scrapes(
        teams.filter(size(roster) > 0), TEAM_SEASON_KEY, roster.alias("state")
    )
    scrapes = (
        _order_by_scrape_time(rosters, TEAM_SEASON_KEY)
        .with_previous("previous_at", scraped_at)
        .with_next("next_at", scraped_at)
    )

    # Each roster is the new side of the diff with the previous scrape and the old side of the next.
    def build_side(seen_at: Column, is_later: bool) -> Column:
        return struct(seen_at.alias("seen_at"), lit(is_later).alias("is_later"))

    def get_first_entry(condition: Column) -> Column:
        return min_by("entry", when(condition, col("entry_no")))

    diff_sides = array(
        build_side(when(col("previous_at").isNotNull(), scraped_at), True),
        build_side(col("next_at"), False),
    )
    entry_pairs = (
        scrapes.rows.select(*TEAM_SEASON_KEY, "state", inline(diff_sides))
        .filter(col("seen_at").isNotNull())
        .select(
            *TEAM_SEASON_KEY,
            "seen_at",
            "is_later",
            posexplode("state").alias("entry_no", "entry"),
        )
        .filter(col("entry.person_key") != "")
        .groupBy(*TEAM_SEASON_KEY, "seen_at", "entry.person_key")
        .agg(
            get_first_entry(~col("is_later")).alias("old"),
            get_first_entry(col("is_later")).alias("new"),
        )
    )
    old_jersey = col("old.jersey_number")
    new_jersey = col("new.jersey_number")
    change = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "dropped")
        .when(old_jersey != new_jersey, "renumbered")
    )
    return (
        entry_pairs.withColumns(
            {"move": change, "old_jersey": old_jersey, "new_jersey": new_jersey}
        )
        .filter(col("move").isNotNull())
        .drop("old", "new")
    )


def find_corrected_games(messages: DataFrame) -> DataFrame:
    """Return games whose teams or scores changed between scrapes, with first and last scores."""
    games = get_valid_messages(messages, GAME_MESSAGE, _GAME_RESULT_COLUMNS)
    state = col("state")
    previous_state = col("state_before")
    scrapes = _deduplicate_scrapes(
        games, ["game_id"], struct(*_GAME_RESULT_COLUMNS).alias("state")
    )
    lagged = (
        _order_by_scrape_time(scrapes, ["game_id"])
        .with_previous("state_before", state)
        .rows
    )
    has_changed = previous_state.isNotNull() & ~state.eqNullSafe(previous_state)
    score_aggs = [
        agg_func(state[score], "scraped_at").alias(f"{prefix}_{score}")
        for prefix, agg_func in (("first", min_by), ("last", max_by))
        for score in ("winner_score", "loser_score")
    ]
    summaries = lagged.groupBy("game_id").agg(
        count("*").alias("n_scrapes"),
        count_if(has_changed).alias("n_changes"),
        F.max(when(has_changed, col("scraped_at"))).alias("last_changed_at"),
        *score_aggs,
    )
    return summaries.filter(col("n_changes") > 0)


def find_games_without_id(deliveries: DataFrame) -> DataFrame:
    """Return the latest version of each game that never had an ID, keyed by its date and teams."""
    keys = ["gender", "season", *GAME_FALLBACK_KEY]
    details = ["location", "winner_score", "loser_score", "comment"]
    games = with_envelope(deliveries, [GAME_MESSAGE], keys)
    games = games.filter(col("status") != UNREADABLE).dropna(subset=keys)

    # Messages with an ID only exclude their game, so they aggregate to one row with no payload.
    is_missing_id = col("game_id").isNull()
    grouped = games.groupBy(*keys).agg(
        bool_and(is_missing_id).alias("never_identified"),
        F.max(when(is_missing_id, struct(*VERSION_ORDER)))["payload"].alias("payload"),
        count_distinct(when(is_missing_id, col("message_id"))).alias("n_messages"),
    )
    return with_fields(
        grouped.filter("never_identified"), GAME_MESSAGE, details
    ).select(
        *keys,
        concat_ws(":", *GAME_FALLBACK_KEY).alias("fallback_key"),
        *details,
        "n_messages",
    )
