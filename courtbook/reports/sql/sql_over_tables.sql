SELECT league, gender, high_school, count(DISTINCT person_key) AS n_players, count(DISTINCT team_key) AS n_teams,
       min(season) AS first_season, max(season) AS last_season
FROM fact_roster JOIN dim_team USING (team_key, gender)
WHERE high_school <> ''
GROUP BY ALL
HAVING n_players >= 2
