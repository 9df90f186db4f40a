WITH checks AS (
    SELECT person_key, gender, season, stat_type, unnest([
        {rule: 'fg_made', stated: fg_made::DOUBLE, expected: fg_attempted::DOUBLE, broken: fg_made > fg_attempted},
        {rule: 'three_made', stated: three_made, expected: three_attempted, broken: three_made > three_attempted},
        {rule: 'ft_made', stated: ft_made, expected: ft_attempted, broken: ft_made > ft_attempted},
        {rule: 'games_started', stated: games_started, expected: games_played, broken: games_started > games_played},
        {rule: 'points', stated: points, expected: 2 * fg_made::BIGINT + three_made + ft_made,
         broken: points <> 2 * fg_made::BIGINT + three_made + ft_made},
        {rule: 'points_pg', stated: points_pg, expected: points / games_played,
         broken: games_played > 0 AND abs(points_pg * games_played - points) > 0.1 * games_played}
    ], recursive := true)
    FROM fact_player_season_stats
)
SELECT * EXCLUDE (broken) FROM checks WHERE broken
