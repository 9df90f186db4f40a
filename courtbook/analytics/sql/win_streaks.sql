WITH
-- include analytics/team_games
, seasons AS (
    SELECT gender, season, team_name, string_agg(if(won, 'W', 'L'), '' ORDER BY game_date, game_id) AS results
    FROM team_games
    WHERE game_date IS NOT NULL
    GROUP BY ALL
)
SELECT gender, season, team_name, len(results) AS n_games,
       list_max([len(run) FOR run IN split(results, 'L')])::INT AS longest_wins,
       list_max([len(run) FOR run IN split(results, 'W')])::INT AS longest_losses,
       (len(rtrim(results, 'L')) - len(rtrim(results, 'W')))::INT AS current_streak,
       right(results, 5) AS last_five
FROM seasons
