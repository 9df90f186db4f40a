-- The lines of the raw zone.
landed AS (
    SELECT topic, (received_at AT TIME ZONE 'UTC')::DATE AS dt, regexp_replace(payload, '[\r\n]', ' ', 'g') AS line
    FROM topic_messages
    WHERE topic IN ('league.team_season.raw', 'league.player_profile.raw', 'league.game.raw') AND payload <> ''
)
