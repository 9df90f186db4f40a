"""Reporting layer over the warehouse: endpoint queries, dashboard tables and SQL views."""
