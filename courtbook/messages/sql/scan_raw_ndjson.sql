WITH
-- include messages/decoded
SELECT topic, (received_at AT TIME ZONE 'UTC')::DATE AS dt, doc IS NOT NULL AS readable,
       TRY_CAST(doc->>'schema_version' AS INT) AS schema_version, doc->>'source_url' AS source_url,
       gender, scraped_at,
       CASE topic WHEN 'league.team_season.raw' THEN team_key
                  WHEN 'league.player_profile.raw' THEN person_key ELSE game_id END AS entity_key,
       len(TRY_CAST(CASE topic WHEN 'league.team_season.raw' THEN doc->'schedule'
                               WHEN 'league.player_profile.raw' THEN doc->'career' END AS JSON[]))::INT AS n_items
FROM decoded
WHERE payload <> ''
