"""Data sources and sinks: file systems, the message broker, the warehouse and databases."""
