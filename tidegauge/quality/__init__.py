"""Data quality checks for the feed, filters, news sources and persisted state behind the index."""
