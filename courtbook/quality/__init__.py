"""Data quality checks: pre-load validation, post-load audits and cross-source reconciliation."""
