WITH
-- include messages/decoded
, stints AS (
    SELECT person_key, gender, e->>'season' AS season, e->>'team_key' AS career_team
    FROM (SELECT person_key, gender, unnest(doc->'$.career[*]') AS e
          FROM newest WHERE topic = 'league.player_profile.raw')
    WHERE (e->>'gender') = gender
)
SELECT person_key, gender, season, min(career_team) AS team_key, count(DISTINCT career_team) AS n_teams
FROM fact_player_season_stats line LEFT JOIN stints USING (person_key, gender, season)
WHERE line.team_key IS NULL
GROUP BY person_key, gender, season
