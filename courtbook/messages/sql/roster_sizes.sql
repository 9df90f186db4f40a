WITH
-- include messages/decoded
SELECT DISTINCT message_id, team_key, gender, season,
       len(doc->'$.roster[*]')::INT AS n_entries,
       len([e FOR e IN json_extract(doc, '$.roster[*]') IF coalesce(e->>'person_key', '') = ''])::INT AS n_keyless
FROM valid
WHERE topic = 'league.team_season.raw'
