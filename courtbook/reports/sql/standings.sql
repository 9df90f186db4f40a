SELECT gender, season, record.league,
       (row_number() OVER (PARTITION BY gender, season, record.league
                           ORDER BY team.division NULLS LAST, coalesce(conf_pct, 0) DESC, team_key))::INT AS row_no,
       team_key, display_name, team.division, conf_wins, conf_losses, conf_pct,
       overall_wins, overall_losses, overall_pct, conf_points_for, conf_points_against
FROM fact_team_season record JOIN dim_team team USING (team_key, gender)
WHERE record.league IS NOT NULL
