WITH
-- include messages/decoded
, kept AS (
    SELECT team_key, gender, season, scraped_at, doc->'$.roster[*]' AS roster
    FROM valid
    WHERE topic = 'league.team_season.raw' AND scraped_at IS NOT NULL AND len(roster) > 0
    QUALIFY row_number() OVER (PARTITION BY key_text, scraped_at ORDER BY payload DESC) = 1
),
scrapes AS (
    SELECT *, row_number() OVER (PARTITION BY team_key, gender, season ORDER BY scraped_at) AS scrape_no FROM kept
),
entries AS (
    SELECT team_key, gender, season, scrape_no, e->>'person_key' AS person_key, e->>'jersey_number' AS jersey
    FROM (SELECT *, unnest(roster) AS e, generate_subscripts(roster, 1) AS entry_no FROM scrapes)
    WHERE person_key <> ''
    QUALIFY row_number() OVER (PARTITION BY team_key, gender, season, scrape_no, person_key ORDER BY entry_no) = 1
),
earlier AS (SELECT * REPLACE (scrape_no + 1 AS scrape_no) FROM entries)
SELECT team_key, gender, season, scraped_at AS seen_at, person_key,
       CASE WHEN earlier.person_key IS NULL THEN 'added' WHEN entries.person_key IS NULL THEN 'dropped'
            WHEN earlier.jersey <> entries.jersey THEN 'renumbered' END AS move,
       earlier.jersey AS old_jersey, entries.jersey AS new_jersey
FROM earlier
FULL JOIN entries USING (team_key, gender, season, scrape_no, person_key)
JOIN scrapes USING (team_key, gender, season, scrape_no)
WHERE scrape_no > 1 AND move IS NOT NULL
