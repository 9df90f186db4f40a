SELECT person_key, gender, season, stat_type, r.team_key AS roster_team_key, s.team_key AS stored_team_key,
       games_played, points
FROM fact_player_season_stats s
LEFT JOIN fact_roster r USING (person_key, gender, season)
