WITH RECURSIVE
-- include analytics/team_games
, scored AS (SELECT * FROM team_games WHERE margin IS NOT NULL),
teams AS (SELECT gender, season, team_name, count(*) AS n_games, avg(margin) AS mean_margin FROM scored GROUP BY ALL),
-- Each step shrinks the error by 0.8, so 150 of them reach the precision of a double.
steps AS (
    SELECT 0 AS step, gender, season, team_name AS opponent, mean_margin AS strength FROM teams
    UNION ALL
    SELECT step + 1, gender, season, team_name, avg(margin + 0.8 * strength)
    FROM steps JOIN scored USING (gender, season, opponent)
    WHERE step < 150
    GROUP BY step, gender, season, team_name
)
SELECT teams.*, 100 + strength AS rating
FROM teams JOIN steps USING (gender, season)
WHERE step = 150 AND opponent = team_name
