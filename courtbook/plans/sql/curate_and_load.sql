WITH
-- include curate/snapshots
, offered AS (
    SELECT 'fact_team_season' AS table_name, count(*) AS snapshot_rows FROM team_seasons
    UNION ALL SELECT 'fact_roster', count(*) FROM rosters
    UNION ALL SELECT 'dim_player', count(*) FROM players
    UNION ALL SELECT 'fact_player_season_stats', count(*) FROM player_stats
    UNION ALL SELECT 'fact_game', count(*) FROM games
),
loaded AS (
    SELECT 'fact_team_season' AS table_name, action FROM (
-- include curate/load_team_seasons
    ) UNION ALL SELECT 'fact_roster', action FROM (
-- include curate/load_rosters
    ) UNION ALL SELECT 'dim_player', action FROM (
-- include curate/load_players
    ) UNION ALL SELECT 'fact_player_season_stats', action FROM (
-- include curate/load_player_stats
    ) UNION ALL SELECT 'fact_game', action FROM (
-- include curate/load_games
    )
)
SELECT table_name, snapshot_rows, snapshot_rows - count(*) FILTER (action <> 'kept') AS rejected_rows,
       count(*) FILTER (action = 'inserted') AS inserted_rows, count(*) FILTER (action = 'updated') AS updated_rows,
       count(action) AS final_rows
FROM offered LEFT JOIN loaded USING (table_name)
GROUP BY table_name, snapshot_rows
