-- include messages/decoded
-- The five curated snapshots, and every version of every game.
, team_seasons AS (
    SELECT team_key, gender, season, doc->>'league' AS league, doc->>'division' AS division,
           doc->>'head_coach' AS head_coach,
           TRY_CAST(doc->>'$.record.conference.wins' AS INT) AS conf_wins,
           TRY_CAST(doc->>'$.record.conference.losses' AS INT) AS conf_losses,
           TRY_CAST(doc->>'$.record.conference.pct' AS DOUBLE) AS conf_pct,
           TRY_CAST(doc->>'$.record.conference.points_for' AS INT) AS conf_points_for,
           TRY_CAST(doc->>'$.record.conference.points_against' AS INT) AS conf_points_against,
           TRY_CAST(doc->>'$.record.overall.wins' AS INT) AS overall_wins,
           TRY_CAST(doc->>'$.record.overall.losses' AS INT) AS overall_losses,
           TRY_CAST(doc->>'$.record.overall.pct' AS DOUBLE) AS overall_pct,
           TRY_CAST(doc->>'$.record.overall.points_for' AS INT) AS overall_points_for,
           TRY_CAST(doc->>'$.record.overall.points_against' AS INT) AS overall_points_against
    FROM newest
    WHERE topic = 'league.team_season.raw'
),
rosters AS (
    SELECT e->>'person_key' AS person_key, gender, team_key, season, e->>'jersey_number' AS jersey_number,
           e->>'position' AS position, TRY_CAST(e->>'height_inches' AS INT) AS height_inches,
           e->>'eligibility' AS eligibility, e->>'hometown' AS hometown, e->>'high_school' AS high_school,
           NULL::VARCHAR AS prior_team
    FROM (SELECT gender, team_key, season, unnest(doc->'$.roster[*]') AS e
          FROM newest WHERE topic = 'league.team_season.raw')
    WHERE person_key IS NOT NULL
),
players AS (
    SELECT person_key, gender, doc->>'full_name' AS full_name, doc->>'$.bio.hometown' AS hometown,
           doc->>'$.bio.position' AS position, TRY_CAST(doc->>'$.bio.height_inches' AS INT) AS height_inches,
           doc->>'$.bio.high_school' AS high_school
    FROM newest
    WHERE topic = 'league.player_profile.raw'
),
profile_lines AS (
    SELECT person_key, gender, unnest(from_json(doc->'season_stats', '[{
               "season": "VARCHAR", "stat_type": "VARCHAR", "games_played": "INT", "games_started": "INT",
               "minutes": "INT", "minutes_per_game": "DOUBLE",
               "fg_made": "INT", "fg_attempted": "INT", "fg_pct": "DOUBLE",
               "three_made": "INT", "three_attempted": "INT", "three_pct": "DOUBLE",
               "ft_made": "INT", "ft_attempted": "INT", "ft_pct": "DOUBLE",
               "offensive_reb": "INT", "defensive_reb": "INT", "total_rebounds": "INT", "rebounds_pg": "DOUBLE",
               "personal_fouls": "INT", "assists": "INT", "assists_pg": "DOUBLE", "turnovers": "INT",
               "blocks": "INT", "steals": "INT", "points": "INT", "points_pg": "DOUBLE"}]'), recursive := true)
    FROM newest
    WHERE topic = 'league.player_profile.raw'
),
player_stats AS (
    SELECT person_key, gender, season, team_key,
           profile_lines.* EXCLUDE (person_key, gender, season) REPLACE (NULL::DOUBLE AS assists_pg)
    FROM profile_lines
    LEFT JOIN (SELECT person_key, gender, season, min(team_key) AS team_key FROM rosters GROUP BY ALL)
        USING (person_key, gender, season)
    WHERE season IS NOT NULL AND stat_type IS NOT NULL
),
game_versions AS (
    SELECT game_id, gender, season,
           try_strptime(regexp_extract(doc->>'date_raw', '^[A-Za-z]{3}[\s\p{Z}]+([A-Za-z]{3} \d\d?, \d{4})$', 1),
                        '%b %d, %Y')::DATE AS game_date,
           doc->>'location' AS location, doc->>'winner_display' AS winner_team_key,
           doc->>'loser_display' AS loser_team_key, TRY_CAST(doc->>'winner_score' AS INT) AS winner_score,
           TRY_CAST(doc->>'loser_score' AS INT) AS loser_score, doc->>'comment' AS comment,
           scraped_at AS version_at, payload
    FROM valid
    WHERE topic = 'league.game.raw'
),
games AS (
    SELECT * EXCLUDE (version_at, payload) FROM game_versions
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY version_at DESC NULLS LAST, payload DESC) = 1
)
