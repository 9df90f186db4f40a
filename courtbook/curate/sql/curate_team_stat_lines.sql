WITH
-- include messages/decoded
, scoped AS (
    SELECT team_key, gender, season, doc->'$.roster[*]' AS roster, unnest(['overall', 'league']) AS scope,
           unnest([doc->'$.season_stats_overall[*]', doc->'$.season_stats_league[*]']) AS lines
    FROM newest WHERE topic = 'league.team_season.raw'
),
lines AS (SELECT *, unnest(range(len(lines))) AS line_idx, unnest(lines) AS line FROM scoped),
named AS (
    SELECT *, list_distinct([e->>'person_key' FOR e IN roster
                             IF (e->>'full_name') = (line->>'player_name') AND (e->>'person_key') <> '']) AS keys
    FROM lines WHERE json_type(line) = 'OBJECT'
)
SELECT team_key, gender, season, scope, line_idx, line->>'player_name' AS player_name,
       if(len(keys) = 1, keys[1], NULL) AS person_key,
       unnest(from_json(line, '{
           "games_played": "INT", "minutes": "INT", "minutes_per_game": "DOUBLE",
           "three_made": "INT", "three_attempted": "INT", "three_pct": "DOUBLE",
           "fg_made": "INT", "fg_attempted": "INT", "fg_pct": "DOUBLE",
           "ft_made": "INT", "ft_attempted": "INT", "ft_pct": "DOUBLE",
           "offensive_reb": "INT", "defensive_reb": "INT", "total_rebounds": "INT", "rebounds_pg": "DOUBLE",
           "personal_fouls": "INT", "assists": "INT", "turnovers": "INT",
           "blocks": "INT", "steals": "INT", "points": "INT", "points_pg": "DOUBLE"}'))
FROM named
