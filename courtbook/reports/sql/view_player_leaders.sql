SELECT full_name, person_key, gender, season, team_key, points_pg, rebounds_pg, assists_pg, games_played
FROM fact_player_season_stats NATURAL JOIN dim_player
WHERE stat_type = 'regular'
