WITH
-- include curate/snapshots
SELECT * FROM games
