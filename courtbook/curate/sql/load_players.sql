WITH
-- include curate/snapshots
, accepted AS (SELECT * FROM players WHERE full_name IS NOT NULL AND gender IN ('MBB', 'WBB'))
SELECT accepted.*, if(stored.gender IS NULL, 'inserted', 'updated') AS action
FROM accepted LEFT JOIN dim_player AS stored USING (person_key, gender)
UNION ALL
SELECT *, 'kept' FROM dim_player ANTI JOIN accepted USING (person_key, gender)
