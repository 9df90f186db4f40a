SELECT person_key, gender, season, (row_number() OVER (PARTITION BY person_key, gender ORDER BY season DESC))::INT AS row_no,
       coalesce(nullif(team_key, ''), '—') AS team_text,
       coalesce(games_played::VARCHAR, '—') AS gp_text,
       coalesce(round(minutes_per_game, 1)::VARCHAR, '—') AS mpg_text,
       coalesce(round(points_pg, 1)::VARCHAR, '—') AS ppg_text,
       coalesce(round(rebounds_pg, 1)::VARCHAR, '—') AS rpg_text,
       coalesce(assists::VARCHAR, '—') AS assists_text,
       coalesce(round(fg_pct, 1)::VARCHAR, '—') AS fg_text,
       coalesce(round(three_pct, 1)::VARCHAR, '—') AS three_text,
       coalesce(round(ft_pct, 1)::VARCHAR, '—') AS ft_text
FROM fact_player_season_stats SEMI JOIN dim_player USING (person_key, gender)
WHERE stat_type = 'regular'
