"""Example-based tests that check each query against hand-computed results on synthetic rows."""
