SELECT person_key, gender, stat_type, count(*) AS n_seasons, min(season) AS first_season, max(season) AS last_season,
       sum(games_played)::BIGINT AS games_played, sum(points)::BIGINT AS points,
       sum(total_rebounds)::BIGINT AS total_rebounds, sum(assists)::BIGINT AS assists,
       sum(points) FILTER (games_played IS NOT NULL) / nullif(sum(games_played) FILTER (points IS NOT NULL), 0) AS points_pg,
       sum(assists) FILTER (games_played IS NOT NULL) / nullif(sum(games_played) FILTER (assists IS NOT NULL), 0) AS assists_pg,
       100 * sum(fg_made) FILTER (fg_attempted IS NOT NULL) / nullif(sum(fg_attempted) FILTER (fg_made IS NOT NULL), 0) AS fg_pct
FROM fact_player_season_stats
GROUP BY person_key, gender, stat_type
