WITH by_prior_season AS (
    SELECT person_key, gender, later.season, later.team_key, earlier.season AS prior_season,
           min(earlier.team_key) AS prior_team, bool_or(earlier.team_key = later.team_key) AS stayed
    FROM fact_roster later JOIN fact_roster earlier USING (person_key, gender)
    WHERE earlier.season < later.season
    GROUP BY person_key, gender, later.season, later.team_key, earlier.season
    QUALIFY prior_season = max(prior_season) OVER (PARTITION BY person_key, gender, later.season)
)
SELECT person_key, m.gender, season, m.team_key, joined.league, prior_season, prior_team, former.league AS prior_league
FROM by_prior_season m
LEFT JOIN dim_team joined ON joined.team_key = m.team_key AND joined.gender = m.gender
LEFT JOIN dim_team former ON former.team_key = m.prior_team AND former.gender = m.gender
WHERE NOT stayed
