-- Each game between two different teams, once from each side.
team_games AS (
    SELECT game_id, gender, season, game_date,
           unnest([winner_team_key, loser_team_key]) AS team_name, unnest([loser_team_key, winner_team_key]) AS opponent,
           unnest([true, false]) AS won, unnest([1, -1]) * (winner_score::BIGINT - loser_score) AS margin
    FROM fact_game
    WHERE winner_team_key <> loser_team_key
)
