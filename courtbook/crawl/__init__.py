"""Crawl planning: selects the pages to fetch. Fetching itself happens outside Spark."""
