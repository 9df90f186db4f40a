WITH
-- include curate/snapshots
, teams AS (SELECT team_key, gender, season, doc FROM newest WHERE topic = 'league.team_season.raw'),
listed AS (
    SELECT team_key, gender, season, e->>'person_key' AS person_key, list(e->>'full_name') AS names
    FROM (SELECT *, unnest(doc->'$.roster[*]') AS e FROM teams)
    WHERE person_key <> ''
    GROUP BY ALL
),
team_lines AS (SELECT team_key, gender, season, unnest(doc->'$.season_stats_league[*]') AS line FROM teams),
compared AS (
    SELECT team_key, gender, season, person_key,
           (SELECT sum(TRY_CAST(line->>'points' AS INT)) FROM team_lines t
            WHERE t.team_key = l.team_key AND t.gender = l.gender AND t.season = l.season
              AND list_contains(names, line->>'player_name'))::BIGINT AS team_points,
           (SELECT sum(points) FROM profile_lines p
            WHERE p.person_key = l.person_key AND p.gender = l.gender AND p.season = l.season
              AND stat_type = 'regular')::BIGINT AS profile_points
    FROM listed l
)
SELECT *, CASE WHEN team_points = profile_points THEN 'match' WHEN team_points <> profile_points THEN 'differs'
               WHEN team_points IS NOT NULL THEN 'team_only' WHEN profile_points IS NOT NULL THEN 'profile_only'
               ELSE 'neither' END AS status
FROM compared
