WITH RECURSIVE
members AS (SELECT person_key, gender, dense_rank() OVER (ORDER BY gender, team_key, season) AS squad FROM fact_roster),
shared AS (SELECT DISTINCT a.squad, b.squad AS other FROM members a JOIN members b USING (person_key, gender)),
linked AS (
    SELECT squad, min(person_key) AS label FROM members GROUP BY squad
    UNION
    SELECT other, label FROM linked JOIN shared USING (squad)
),
labelled AS (
    SELECT DISTINCT person_key, gender, network_key
    FROM members JOIN (SELECT squad, min(label) AS network_key FROM linked GROUP BY squad) USING (squad)
)
SELECT *, count(*) OVER (PARTITION BY gender, network_key) AS network_size FROM labelled
