WITH items AS (
    SELECT 'seasons' AS endpoint, ['all'] AS request, 1 AS n FROM dim_season
    UNION ALL SELECT 'teams', [gender, league], 1 FROM (
-- include reports/list_teams
    ) UNION ALL SELECT 'standings', [gender, season, league], 1 FROM (
-- include reports/standings
    ) UNION ALL SELECT 'team', [gender, team_key], 1 FROM (
-- include reports/team_detail
    ) UNION ALL SELECT 'roster', [gender, team_key, season], 1 FROM (
-- include reports/team_roster
    ) UNION ALL SELECT 'player', [gender, person_key], len(stats) FROM (
-- include reports/player_detail
    ) UNION ALL SELECT 'leaders', [gender, season, league, stat], 1 FROM (
-- include reports/stat_leaders
    ) UNION ALL SELECT 'games', [gender, season], 1 FROM (
-- include reports/recent_games
    )
)
SELECT endpoint, array_to_string(request, '/') AS doc_key, sum(n)::INT AS n_items FROM items GROUP BY endpoint, request
