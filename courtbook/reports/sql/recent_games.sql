SELECT gender, season,
       (row_number() OVER (PARTITION BY gender, season ORDER BY game_date DESC NULLS LAST, game_id))::INT AS row_no,
       game_id, game_date, location, winner_team_key, winner_score, loser_team_key, loser_score, comment,
       coalesce(winner_score::VARCHAR, '—') || '-' || coalesce(loser_score::VARCHAR, '—') AS score_label
FROM fact_game
QUALIFY row_no <= 200
