import random
import re
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from courtbook.analytics import duplicates, queries, styles
from courtbook.schemas.tables import DIM_PLAYER, FACT_ROSTER
from tests.support.frames import (
    to_multiset,
    connect_duckdb,
    make_df,
    get_executed_plan,
    collect_tuples,
    write_archive,
)


def test_approx_quantiles_are_within_rank_tolerance(spark, any_data):
    reference = connect_duckdb(any_data).sql("""
        SELECT gender, season, name, list(value::DOUBLE ORDER BY value)
        FROM (UNPIVOT fact_player_season_stats
              ON points_pg, rebounds_pg, minutes_per_game, fg_pct, three_pct, ft_pct)
        WHERE stat_type = 'regular'
        GROUP BY ALL
    """)
    values_by_group = {tuple(group): values for *group, values in reference.fetchall()}
    rows = collect_tuples(queries.approx_stat_quantiles(spark, any_data))
    assert len(rows) == 6 * len(values_by_group)
    for *group, percentile, n_values, value in rows:
        values = values_by_group[tuple(group)]
        assert n_values == len(values) and value in values
        rank = n_values * percentile / 100
        assert (
            bisect_left(values, value) - 1e-9 <= rank <= bisect_right(values, value) + 1
        )


def test_similar_players_match_brute_force(spark, any_data):
    rate_exprs = ", ".join(f"40.0 * {stat} / minutes" for stat in styles.STYLE_STATS)
    features = connect_duckdb(any_data).sql(f"""
        SELECT person_key, gender, season, [{rate_exprs}] AS vector FROM fact_player_season_stats
        WHERE stat_type = 'regular' AND minutes >= 100 AND list_count(vector) = 6
    """)
    people, genders, seasons, vectors = map(np.array, zip(*features.fetchall()))
    expected = {}
    for person, gender, season, vector in zip(people, genders, seasons, vectors):
        candidates = vectors[(genders == gender) & (people != person)]
        for rank, distance in enumerate(
            np.sort(np.linalg.norm(candidates - vector, axis=1))[:5], 1
        ):
            expected[person, gender, season, rank] = distance
    actual = collect_tuples(queries.similar_players(spark, any_data))
    assert len(actual) == len(expected)
    assert {row[:4]: row[-1] for row in actual} == pytest.approx(expected)


def test_links_duplicates_but_not_distinct_players_with_same_name(spark, tiny_groups):
    bio = {"hometown": "Oak, ON", "high_school": "Hill HS", "height_inches": 73}
    players, rosters = [], []

    def add_player(key, name, *years, gender="MBB", roster_fields=None, **overrides):
        players.append(
            {"person_key": key, "gender": gender, "full_name": name, **bio, **overrides}
        )
        entry = {
            "person_key": key,
            "gender": gender,
            "team_key": key,
            **(roster_fields or {}),
        }
        rosters.extend({**entry, "season": f"20{year}-{year + 1}"} for year in years)

    add_player("z-first", "Édouard O'Marr", 21)
    add_player("second", "Edo OMar", 22, 23, height_inches=0)
    add_player(
        "a-third",
        "EDO  OMAR",
        24,
        high_school=None,
        roster_fields={"high_school": "hill hs"},
    )
    add_player("nameless-1", "Al Quist", 21)
    add_player("quist-al-2", "", 23, high_school="", height_inches=74)
    rosters.append(
        {"person_key": "quis-al-3", "gender": "MBB", "season": "2025-26", **bio}
    )
    add_player("twin-1", "Bo Vik", 21, 22)
    add_player("twin-2", "Bo Vik", 22, 23)
    add_player("namesake-1", "Cy Lund", 21)
    add_player("namesake-2", "Cy Lund", 22, hometown="Elm, BC")
    add_player("namesake-3", "Cy Lund", 23, gender="WBB")
    add_player("brother-1", "Marco Dahl", 21)
    add_player("brother-2", "Martin Dahl", 22)
    add_player("brother-1-again", "Marco Dahl", 23)
    add_player("short-1", "Ed Berg", 21)
    add_player("short-2", "Edward Berg", 22)
    add_player("one-word-1", "Zézinho", 21)
    add_player("one-word-2", "Zezinho", 22)
    for n in range(20):
        add_player(f"crowd-{n}", "Jo Doe", 25)

    links_df = duplicates.link_careers(
        make_df(spark, DIM_PLAYER, players), make_df(spark, FACT_ROSTER, rosters)
    )
    assert sorted(
        collect_tuples(links_df, "person_key", "earlier_key", "career_key")
    ) == [
        ("a-third", "second", "z-first"),
        ("brother-1-again", "brother-1", "brother-1"),
        ("one-word-2", "one-word-1", "one-word-1"),
        ("quis-al-3", "quist-al-2", "nameless-1"),
        ("quist-al-2", "nameless-1", "nameless-1"),
        ("second", "z-first", "z-first"),
        ("short-2", "short-1", "short-1"),
    ]


# Brute-force reference query that applies the duplicate matching rules to every pair of players.
ALL_PAIRS_SQL = r"""
    CREATE MACRO plain(t) AS nullif(lower(trim(regexp_replace(t, '[\s\p{Z}]+', ' ', 'g'))), '');
    CREATE MACRO inches(n) AS if(n > 0, n::BIGINT, NULL);
    WITH careers AS (
        SELECT person_key, gender, min(season) AS began, max(season) AS ended,
               max(plain(hometown)) AS town, max(plain(high_school)) AS school,
               max(inches(height_inches)) AS height
        FROM fact_roster GROUP BY ALL
    ), named AS (
        SELECT person_key, gender, began, ended, coalesce(plain(hometown), town) AS town,
               coalesce(plain(high_school), school) AS school,
               coalesce(inches(height_inches), height) AS height,
               trim(regexp_replace(strip_accents(coalesce(plain(full_name), nullif(
                   regexp_replace(person_key, '^(.+)-([^-]+)-[0-9]+$', '\2 \1'), person_key))),
                   '[^\p{L}\d ]', '', 'g')) AS name
        FROM dim_player FULL JOIN careers USING (person_key, gender)
    ), players AS (
        SELECT *, regexp_extract(name, '^(\S+) ', 1) AS given,
               regexp_replace(name, '^\S+ +', '') AS surname
        FROM named WHERE name <> ''
    )
    SELECT p.person_key, p.gender, e.person_key
    FROM players p JOIN players e ON p.gender = e.gender
    WHERE (starts_with(p.given, e.given) OR starts_with(e.given, p.given))
      AND levenshtein(p.surname, e.surname) <= 1
      AND (p.school = e.school OR p.town = e.town AND abs(p.height - e.height) <= 1)
      AND (p.school = e.school AND p.town = e.town AND abs(p.height - e.height) <= 1) IS NOT FALSE
      AND (e.ended < p.began
           OR e.began IS NULL AND (p.began IS NOT NULL OR e.person_key < p.person_key))
    QUALIFY row_number() OVER (
        PARTITION BY p.person_key, p.gender ORDER BY e.ended DESC NULLS LAST, e.person_key DESC) = 1
"""


@pytest.fixture
def crowded_data(tmp_path):
    """Write an archive of synthetic players with mostly similar names and incomplete bios."""
    choice = random.Random(1).choice
    players = []
    rosters = []
    for key in map(str, range(200)):
        name = choice(["", "E ", "Ed ", "Eda ", "Edo "])
        name += choice(["Ros", "Ross", "Rose", "Rso", "Berg"])
        bio = [
            choice([None, "Oak", "Elm"]),
            None,
            choice([None, 0, 70, 71, 72]),
            choice([None, "Oak", "Hill"]),
        ]
        players.append((key, "MBB", name, *bio))
        rosters += [
            (key, "MBB", team, f"20{choice(range(10, 26))}")
            for team in choice(["", "a", "ab"])
        ]
    return write_archive(tmp_path, {DIM_PLAYER: players, FACT_ROSTER: rosters})


@pytest.mark.parametrize("data", ["small_data", "crowded_data"])
def test_duplicate_players_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    links_df = queries.match_duplicate_players(spark, data_dir)
    expected = connect_duckdb(data_dir).execute(ALL_PAIRS_SQL).fetchall()
    assert expected and to_multiset(
        links_df, "person_key", "gender", "earlier_key"
    ) == to_multiset(expected)


def test_duplicate_matching_broadcasts_only_first_names(
    spark, crowded_data, monkeypatch
):
    original_materialize = duplicates.materialize
    plans = []

    def capture_plan(df, label):
        plans.append(get_executed_plan(df))
        return original_materialize(df, label)

    monkeypatch.setattr(duplicates, "materialize", capture_plan)
    assert not queries.match_duplicate_players(spark, crowded_data).isEmpty()
    join_keys = re.findall(r"BroadcastHashJoin \[(.*?)\]", "".join(plans))
    assert {re.sub(r"#\w+", "", keys) for keys in join_keys} == {"beginning, _key_hash"}
