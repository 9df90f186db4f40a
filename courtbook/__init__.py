"""Basketball league data on Spark: from raw web pages to a warehouse, reports and models."""

__version__ = "0.1.0"
