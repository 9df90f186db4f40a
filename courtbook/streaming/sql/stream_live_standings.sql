WITH
-- include curate/snapshots
SELECT team_key, gender, season, record.league, team.division, display_name, conf_wins, conf_losses, conf_pct,
       (row_number() OVER (PARTITION BY gender, season, record.league, team.division
                           ORDER BY coalesce(conf_pct, 0) DESC, team_key))::INT AS place
FROM team_seasons record JOIN dim_team team USING (team_key, gender)
WHERE record.league IS NOT NULL
