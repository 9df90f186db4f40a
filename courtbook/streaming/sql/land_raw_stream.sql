WITH
-- include messages/landed
SELECT * FROM landed
