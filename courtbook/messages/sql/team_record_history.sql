WITH
-- include messages/decoded
, scrapes AS (
    SELECT team_key, gender, season, scraped_at, doc->>'head_coach' AS head_coach,
           TRY_CAST(doc->>'$.record.conference.wins' AS INT) AS conf_wins,
           TRY_CAST(doc->>'$.record.conference.losses' AS INT) AS conf_losses,
           TRY_CAST(doc->>'$.record.overall.wins' AS INT) AS overall_wins,
           TRY_CAST(doc->>'$.record.overall.losses' AS INT) AS overall_losses,
           json_array(head_coach, conf_wins, conf_losses, overall_wins, overall_losses)::VARCHAR AS state
    FROM valid
    WHERE topic = 'league.team_season.raw' AND scraped_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key_text, scraped_at ORDER BY payload DESC) = 1
),
openers AS (
    SELECT *, row_number() OVER by_time AS scrape_no,
           count(*) OVER (PARTITION BY team_key, gender, season) AS n_all
    FROM scrapes
    WINDOW by_time AS (PARTITION BY team_key, gender, season ORDER BY scraped_at)
    QUALIFY state IS DISTINCT FROM lag(state) OVER by_time
)
SELECT team_key, gender, season, (row_number() OVER by_time)::INT AS version_no,
       scraped_at AS valid_from, lead(scraped_at) OVER by_time AS valid_to,
       head_coach, conf_wins, conf_losses, overall_wins, overall_losses,
       coalesce(lead(scrape_no) OVER by_time, n_all + 1) - scrape_no AS n_scrapes
FROM openers
WINDOW by_time AS (PARTITION BY team_key, gender, season ORDER BY scraped_at)
