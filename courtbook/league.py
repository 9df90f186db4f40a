"""Domain constants for the leagues and the source site."""

GENDERS = ("MBB", "WBB")
DIVISIONS = ("East", "West", "Central")
CURRENT_SEASON = "2025-26"

# Stat line types, in the order their tables appear on a profile page.
STAT_TYPES = ("regular", "playoff", "national", "overall")

# Team record scopes, in the order they appear on a team page.
RECORD_SCOPES = ("conference", "national", "overall")

SITE_URL = "https://archive.example/history/"
SITE_BANNER = "Court Archive"

# Composite keys used for joins and grouping.
PLAYER_KEY = ["person_key", "gender"]
TEAM_KEY = ["team_key", "gender"]
PLAYER_SEASON_KEY = [*PLAYER_KEY, "season"]
TEAM_SEASON_KEY = [*TEAM_KEY, "season"]
