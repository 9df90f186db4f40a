WITH subjects AS (
    SELECT 'team_season' AS kind, 'teamseason' AS script, 'Team' AS parameter, team_key AS subject, league, team_key
    FROM tracked_teams
    UNION
    SELECT 'game', 'seasongames', 'League', league, league, NULL FROM tracked_teams
),
by_gender AS (SELECT *, unnest(['MBB', 'WBB']) AS gender FROM subjects),
by_season AS (SELECT *, unnest((SELECT list(season) FROM dim_season)) AS season FROM by_gender)
SELECT replace(format('https://archive.example/history/{}.php?Gender={}&Season={}&{}={}',
                      script, gender, url_encode(season), parameter, url_encode(subject)), '%20', '+') AS url,
       kind, league, gender, season, team_key
FROM by_season
