-- Every qualifying regular line once per statistic that it has, with its rank in the league.
ranked AS (
    SELECT gender, season, league, stat,
           (row_number() OVER (PARTITION BY gender, season, league, stat ORDER BY amount DESC, person_key))::INT AS row_no,
           person_key, full_name, team_key, amount, games_played, points_pg, rebounds_pg
    FROM (
        SELECT *,
               unnest(['points_pg', 'rebounds_pg', 'assists', 'fg_pct', 'three_pct', 'ft_pct',
                       'points', 'total_rebounds', 'steals', 'blocks']) AS stat,
               unnest([points_pg, rebounds_pg, assists, fg_pct, three_pct, ft_pct,
                       points, total_rebounds, steals, blocks]) AS amount
        FROM fact_player_season_stats SEMI JOIN fact_roster USING (person_key, gender, team_key, season)
        WHERE stat_type = 'regular'
    )
    JOIN dim_team USING (team_key, gender)
    JOIN dim_player USING (person_key, gender)
    WHERE amount IS NOT NULL
)
