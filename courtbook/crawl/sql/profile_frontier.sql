WITH
-- include messages/decoded
, wanted AS (
    SELECT gender, unnest(doc->>'$.roster[*].person_key') AS person_key FROM valid WHERE topic = 'league.team_season.raw'
    EXCEPT
    SELECT gender, person_key FROM valid WHERE topic = 'league.player_profile.raw'
)
SELECT gender, person_key,
       replace(format('https://archive.example/history/person.php?Gender={}&Person={}',
                      url_encode(gender), url_encode(person_key)), '%20', '+') AS url
FROM wanted
WHERE person_key <> ''
