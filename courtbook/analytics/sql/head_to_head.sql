WITH
-- include analytics/team_games
SELECT gender, team_name AS team_a, opponent AS team_b, count(*) AS n_games, count(*) FILTER (won) AS a_wins,
       count(*) FILTER (NOT won) AS b_wins, sum(margin)::BIGINT AS a_margin, max(game_date) AS last_date,
       last(if(won, team_name, opponent) ORDER BY game_date NULLS FIRST, game_id) AS last_winner
FROM team_games
WHERE team_name < opponent
GROUP BY gender, team_name, opponent
