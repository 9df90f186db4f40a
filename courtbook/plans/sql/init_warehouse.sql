WITH tracked AS (SELECT DISTINCT team_key, unnest(['MBB', 'WBB']) AS gender, league, division, display_name FROM tracked_teams)
SELECT tracked.*, if(stored.gender IS NULL, 'inserted', 'updated') AS action
FROM tracked LEFT JOIN dim_team AS stored USING (team_key, gender)
UNION ALL
SELECT *, 'kept' FROM dim_team ANTI JOIN tracked USING (team_key, gender)
