SELECT *, (row_number() OVER (PARTITION BY gender, league ORDER BY division NULLS LAST, display_name, team_key))::INT AS row_no
FROM dim_team
WHERE gender IN ('MBB', 'WBB')
