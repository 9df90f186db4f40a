SELECT dim_team.*, head_coach, conf_wins, conf_losses, conf_pct, overall_wins, overall_losses, overall_pct
FROM dim_team JOIN fact_team_season USING (team_key, gender)
WHERE season = '2025-26'
UNION ALL BY NAME
SELECT * FROM dim_team ANTI JOIN fact_team_season USING (team_key, gender)
