WITH
-- include curate/snapshots
SELECT team_key, gender, season, 'unknown_season' AS rule FROM team_seasons ANTI JOIN dim_season USING (season)
UNION ALL
SELECT team_key, gender, season, 'unknown_team' FROM team_seasons ANTI JOIN dim_team USING (team_key, gender)
