"""Build a leaderboard directly from raw pages to preview a crawl before loading it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, desc, inline, transform

from courtbook.extract import profile, team
from courtbook.extract.pages import filter_pages_by_kind, parse_pages
from courtbook.extract.tables import Section, alias_fields
from courtbook.functions.arrays import find_first
from courtbook.league import PLAYER_KEY, PLAYER_SEASON_KEY, TEAM_SEASON_KEY
from courtbook.operators.latest import latest_per_key
from courtbook.operators.ordered import ROW_NO, top_per_group
from courtbook.schemas.messages import PROFILE_MESSAGE, TEAM_MESSAGE, MessageKind

_FETCH_ORDER = ("scraped_at", "page_id")


def _extract_from_latest_pages(
    pages: DataFrame, kind: MessageKind, parts: list[str], **fields: Column
) -> DataFrame:
    """Extract `fields` from the latest fetch of each page.

    Extracting before deduplicating keeps the HTML out of the shuffle.
    """
    keyed_pages = (
        filter_pages_by_kind(pages, kind)
        .select(*kind.key, *_FETCH_ORDER, "html")
        .dropna(subset=kind.key)
    )
    extracted = parse_pages(keyed_pages, *parts).select(
        *kind.key, *_FETCH_ORDER, *alias_fields(fields)
    )
    return latest_per_key(extracted, kind.key, _FETCH_ORDER)


def _select_section_fields(section: Section, *field_names: str) -> Column:
    def select_fields(row: Column) -> dict[str, Column]:
        fields = section.read(row)
        return {name: fields[name] for name in field_names}

    return Section(section.rows, select_fields).as_array()


def top_scorers(pages: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top players by regular-season points per game for each gender and season.

    Players without a name or a roster entry are excluded.
    """
    player_teams = (
        _extract_from_latest_pages(
            pages,
            TEAM_MESSAGE,
            ["tables"],
            roster=_select_section_fields(team.roster(), "person_key"),
        )
        .select(*TEAM_SEASON_KEY, inline("roster"))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(F.min("team_key").alias("team_key"))
    )
    regular_season_lines = _select_section_fields(
        profile.stat_lines(["regular"]), "season", "points_pg", "games_played"
    )
    profiles = _extract_from_latest_pages(
        pages,
        PROFILE_MESSAGE,
        ["text_lines", "bolds", "tables"],
        full_name=profile.player_name(),
        lines=F.filter(
            regular_season_lines, lambda line: line["points_pg"].isNotNull()
        ),
    )
    first_line_per_season = transform(
        array_distinct("lines.season"),
        lambda season: find_first(col("lines"), lambda line: line["season"] == season),
    )
    scorers = (
        profiles.filter(col("full_name").isNotNull())
        .select(*PLAYER_KEY, "full_name", inline(first_line_per_season))
        .join(player_teams, PLAYER_SEASON_KEY)
    )
    leaderboard = top_per_group(
        scorers, ["gender", "season"], [desc("points_pg"), "person_key"], limit
    )
    player_cols = ["person_key", "full_name", "team_key", "points_pg", "games_played"]
    return leaderboard.select("gender", "season", ROW_NO, *player_cols)
