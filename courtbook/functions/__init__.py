"""Column expressions that return null for invalid input, regardless of ANSI mode or time zone."""
