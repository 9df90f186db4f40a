WITH compared AS (
    SELECT team_key, gender, season, overall_wins AS stated_wins, overall_losses AS stated_losses,
           (SELECT count(*) FROM fact_game g
            WHERE g.gender = f.gender AND g.season = f.season AND winner_team_key = display_name) AS game_wins,
           (SELECT count(*) FROM fact_game g
            WHERE g.gender = f.gender AND g.season = f.season AND loser_team_key = display_name) AS game_losses
    FROM fact_team_season f JOIN dim_team USING (team_key, gender)
)
SELECT *, CASE WHEN stated_wins IS NULL OR stated_losses IS NULL THEN 'no_record'
               WHEN stated_wins = game_wins AND stated_losses = game_losses THEN 'match'
               WHEN game_wins > stated_wins OR game_losses > stated_losses THEN 'extra_games'
               ELSE 'missing_games' END AS status
FROM compared
