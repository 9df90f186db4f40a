WITH
-- include curate/snapshots
, accepted AS (SELECT * FROM rosters QUALIFY count(*) OVER (PARTITION BY person_key, gender, team_key, season) = 1)
SELECT accepted.*, coalesce(scraped_at, TIMESTAMPTZ '2026-03-08 06:00:00+00') AS scraped_at,
       if(stored.season IS NULL, 'inserted', 'updated') AS action
FROM accepted LEFT JOIN fact_roster AS stored USING (person_key, gender, team_key, season)
UNION ALL
SELECT *, 'kept' FROM fact_roster ANTI JOIN accepted USING (person_key, gender, team_key, season)
