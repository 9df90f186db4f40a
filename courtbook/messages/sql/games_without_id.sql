WITH
-- include messages/decoded
, games AS (
    SELECT gender, season, doc->>'date_raw' AS date_raw, doc->>'winner_display' AS winner_display,
           doc->>'loser_display' AS loser_display, count(DISTINCT message_id) AS n_messages,
           first(doc ORDER BY scraped_at DESC NULLS LAST, payload DESC) AS last_doc
    FROM decoded
    WHERE topic = 'league.game.raw'
    GROUP BY ALL
    HAVING count(game_id) = 0
)
SELECT gender, season, date_raw, winner_display, loser_display,
       date_raw || ':' || winner_display || ':' || loser_display AS fallback_key,
       last_doc->>'location' AS location, TRY_CAST(last_doc->>'winner_score' AS INT) AS winner_score,
       TRY_CAST(last_doc->>'loser_score' AS INT) AS loser_score, last_doc->>'comment' AS comment, n_messages
FROM games
WHERE gender || season || fallback_key IS NOT NULL
