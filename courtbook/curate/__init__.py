"""Build the five curated snapshots from messages and load them into the warehouse."""
