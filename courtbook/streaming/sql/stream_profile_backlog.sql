WITH
-- include messages/decoded
, listings AS (
    SELECT gender, unnest(doc->>'$.roster[*].person_key') AS person_key, scraped_at
    FROM valid WHERE topic = 'league.team_season.raw' AND scraped_at IS NOT NULL
),
profiles AS (
    SELECT gender, person_key, max(scraped_at) AS last_profile_at
    FROM valid WHERE topic = 'league.player_profile.raw' GROUP BY ALL
)
SELECT gender, person_key, min(scraped_at) AS first_listed_at, max(scraped_at) AS last_listed_at, last_profile_at,
       CASE WHEN last_profile_at IS NULL THEN 'missing' WHEN last_profile_at < last_listed_at THEN 'stale'
            ELSE 'fresh' END AS status
FROM listings LEFT JOIN profiles USING (gender, person_key)
WHERE person_key <> ''
GROUP BY gender, person_key, last_profile_at
