SELECT gender, season, record.league, coalesce(nullif(team.division, ''), '—') AS division_label,
       list({
           team_key: team_key,
           display_name: display_name,
           conf_record: coalesce(conf_wins::VARCHAR, '—') || '-' || coalesce(conf_losses::VARCHAR, '—'),
           pct: coalesce(conf_pct::VARCHAR, '—'),
           overall_record: coalesce(overall_wins::VARCHAR, '—') || '-' || coalesce(overall_losses::VARCHAR, '—'),
           points_for: coalesce(conf_points_for::VARCHAR, '—'),
           points_against: coalesce(conf_points_against::VARCHAR, '—')
       } ORDER BY coalesce(conf_pct, 0) DESC, team_key) AS teams
FROM fact_team_season record JOIN dim_team team USING (team_key, gender)
WHERE record.league IS NOT NULL
GROUP BY ALL
