"""Queries that run each extraction step on the pages in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline

from courtbook.extract import explore, games, profile, team
from courtbook.extract.health import compute_part_coverage
from courtbook.extract.messages import build_messages
from courtbook.extract.pages import filter_pages_by_kind, parse_pages
from courtbook.extract.scorers import top_scorers
from courtbook.extract.tables import alias_fields
from courtbook.extract.triage import write_pages_by_status, triage_report
from courtbook.league import PLAYER_KEY, RECORD_SCOPES, TEAM_SEASON_KEY
from courtbook.schemas.messages import (
    GAME_MESSAGE,
    PROFILE_MESSAGE,
    TEAM_MESSAGE,
    MessageKind,
)
from courtbook.schemas.tables import SITE_PAGES
from courtbook.sources.archive import Archive
from courtbook.sources.workspace import new_work_folder


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).read(SITE_PAGES)


def _read_parsed_pages(
    spark: SparkSession, data_dir: str, kind: MessageKind, *parts: str
) -> DataFrame:
    return parse_pages(filter_pages_by_kind(_read_pages(spark, data_dir), kind), *parts)


def _move_columns_first(df: DataFrame, *leading_cols: str) -> DataFrame:
    return df.select(
        *leading_cols, *[name for name in df.columns if name not in leading_cols]
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visible text of each fetched page, the input to all text extraction rules."""
    return explore.extract_visible_text(_read_pages(spark, data_dir))


def page_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every HTML table row as an array of cell strings."""
    return explore.extract_table_rows(_read_pages(spark, data_dir))


def find_table_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each page's record, roster and career tables by their header labels."""
    return explore.find_labelled_tables(_read_pages(spark, data_dir))


def page_link_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link on each page with the keys from its query parameters."""
    return explore.extract_link_parameters(_read_pages(spark, data_dir))


def clean_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct cell as an integer, double, pair and height to reveal parse failures."""
    return explore.profile_cell_values(_read_pages(spark, data_dir))


def split_failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected pages to separate partitions and return each page's status."""
    return triage_report(
        write_pages_by_status(
            _read_pages(spark, data_dir), new_work_folder(spark, "pages")
        )
    )


def extract_team_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the head coach, league and division from each fetched team page."""
    parsed = _read_parsed_pages(spark, data_dir, TEAM_MESSAGE, "text")
    return parsed.select("page_id", *TEAM_SEASON_KEY, *alias_fields(team.team_header()))


def extract_team_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the conference, national and overall records from each fetched team page."""
    parsed = _read_parsed_pages(spark, data_dir, TEAM_MESSAGE, "tables")
    records = parsed.select("page_id", inline(array(team.team_record())))
    by_scope = records.unpivot("page_id", list(RECORD_SCOPES), "scope", "record")
    return by_scope.select("page_id", "scope", "record.*")


def extract_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract roster entries from team pages, including duplicates and entries with null keys."""
    return team.roster().as_rows(
        _read_parsed_pages(spark, data_dir, TEAM_MESSAGE, "tables"), *TEAM_SEASON_KEY
    )


def extract_team_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract games from team pages, each labelled with its schedule section."""
    return team.schedule().as_rows(
        _read_parsed_pages(spark, data_dir, TEAM_MESSAGE, "tables")
    )


def extract_team_stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract overall and league-only player statistics from team pages."""
    stat_lines = team.stat_lines().as_rows(
        _read_parsed_pages(spark, data_dir, TEAM_MESSAGE, "tables")
    )
    return _move_columns_first(stat_lines, "page_id", "scope")


def extract_player_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the player's name from each fetched profile page."""
    parsed = _read_parsed_pages(spark, data_dir, PROFILE_MESSAGE, "text_lines", "bolds")
    return parsed.select(
        "page_id", *PLAYER_KEY, profile.player_name().alias("full_name")
    )


def extract_player_bio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract hometown, position, height and school from each fetched profile page."""
    parsed = _read_parsed_pages(spark, data_dir, PROFILE_MESSAGE, "text")
    return parsed.select("page_id", *alias_fields(profile.player_bio()))


def extract_playing_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seasons and teams listed on profile pages."""
    parsed = _read_parsed_pages(spark, data_dir, PROFILE_MESSAGE, "tables")
    return profile.career().as_rows(parsed, "person_key")


def extract_player_stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract regular, playoff, national and overall season stat lines from profile pages."""
    parsed = _read_parsed_pages(spark, data_dir, PROFILE_MESSAGE, "tables")
    return _move_columns_first(
        profile.stat_lines().as_rows(parsed, *PLAYER_KEY), "page_id", "stat_type"
    )


def extract_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract games from league game pages, with game IDs where available."""
    parsed = _read_parsed_pages(spark, data_dir, GAME_MESSAGE, "tables")
    return games.games().as_rows(parsed, "gender", "season")


def build_team_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full nested message for each fetched team page."""
    return build_messages(_read_pages(spark, data_dir), TEAM_MESSAGE)


def build_profile_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full nested message for each fetched profile page."""
    return build_messages(_read_pages(spark, data_dir), PROFILE_MESSAGE)


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages per day on which each expected part was found."""
    return compute_part_coverage(_read_pages(spark, data_dir))


def top_scorers_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 scorers per gender and season across all leagues, without a warehouse."""
    return top_scorers(_read_pages(spark, data_dir))
