WITH
-- include reports/ranked_lines
SELECT gender, season, league, stat, row_no, person_key, coalesce(nullif(full_name, ''), person_key) AS player_label,
       team_key, round(amount, 2)::VARCHAR AS value_text, coalesce(games_played::VARCHAR, '—') AS gp_text,
       coalesce(round(points_pg, 1)::VARCHAR, '—') AS ppg_text, coalesce(round(rebounds_pg, 1)::VARCHAR, '—') AS rpg_text
FROM ranked
WHERE row_no <= 25 AND stat NOT IN ('ft_pct', 'points', 'total_rebounds')
