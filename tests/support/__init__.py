"""Helpers for building small test inputs. All names, teams, pages and messages are fictional."""
