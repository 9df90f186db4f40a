"""Explicit schemas for messages and tables. The library never uses schema inference."""
