SELECT *, (row_number() OVER (ORDER BY start_year DESC, season))::INT AS row_no FROM dim_season
