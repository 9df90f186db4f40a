SELECT display_name, team_key, gender, season, league, division, conf_wins, conf_losses, conf_pct, overall_wins, overall_losses
FROM fact_team_season NATURAL JOIN (SELECT team_key, gender, display_name FROM dim_team)
WHERE league IS NOT NULL
