WITH
-- include messages/decoded
, scrapes AS (
    SELECT game_id, scraped_at, TRY_CAST(doc->>'winner_score' AS INT) AS winner_score,
           TRY_CAST(doc->>'loser_score' AS INT) AS loser_score,
           json_array(doc->>'winner_display', doc->>'loser_display', winner_score, loser_score)::VARCHAR AS state
    FROM valid
    WHERE topic = 'league.game.raw' AND scraped_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, scraped_at ORDER BY payload DESC) = 1
),
compared AS (SELECT *, state <> lag(state) OVER (PARTITION BY game_id ORDER BY scraped_at) AS changed FROM scrapes)
SELECT game_id, count(*) AS n_scrapes, count(*) FILTER (changed) AS n_changes,
       max(scraped_at) FILTER (changed) AS last_changed_at,
       first(winner_score ORDER BY scraped_at) AS first_winner_score,
       first(loser_score ORDER BY scraped_at) AS first_loser_score,
       last(winner_score ORDER BY scraped_at) AS last_winner_score,
       last(loser_score ORDER BY scraped_at) AS last_loser_score
FROM compared
GROUP BY game_id
HAVING n_changes > 0
