WITH
-- include curate/snapshots
SELECT r.person_key, gender, team_key, season, if(len(doc->'$.roster[*]') > 0, 'not_listed', 'empty_roster') AS reason,
       jersey_number, r.scraped_at AS first_loaded_at, newest.scraped_at AS checked_at
FROM (FROM fact_roster ANTI JOIN rosters USING (person_key, gender, team_key, season)) r
JOIN newest USING (gender, team_key, season)
WHERE topic = 'league.team_season.raw'
