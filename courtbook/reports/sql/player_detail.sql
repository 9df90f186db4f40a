SELECT dim_player.*, coalesce(stats, []) AS stats
FROM dim_player
LEFT JOIN (SELECT person_key, gender, list(line ORDER BY season DESC, stat_type) AS stats
           FROM fact_player_season_stats line GROUP BY person_key, gender) USING (person_key, gender)
