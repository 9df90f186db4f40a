SELECT team_key, gender, season,
       (row_number() OVER (PARTITION BY team_key, gender, season ORDER BY jersey_number NULLS LAST, person_key))::INT AS row_no,
       person_key, full_name, jersey_number, position, height_inches, eligibility, hometown, high_school,
       coalesce(nullif(full_name, ''), person_key) AS player_label,
       if(height_inches > 0, (height_inches // 12) || '-' || (height_inches % 12), '—') AS height_label
FROM fact_roster LEFT JOIN (SELECT person_key, gender, full_name FROM dim_player) USING (person_key, gender)
