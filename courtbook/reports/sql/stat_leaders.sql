WITH
-- include reports/ranked_lines
SELECT gender, season, league, stat, row_no, person_key, full_name, team_key, amount::DOUBLE AS stat_value,
       games_played, points_pg, rebounds_pg
FROM ranked
WHERE row_no <= 20
