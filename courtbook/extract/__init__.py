"""Extract rows and messages from raw pages.

A single pass on the executors parses HTML into generic nested columns. All team, player and game
extraction rules are column expressions. A missing section yields nulls or no rows, never an error.
"""
