"""Sources and sinks: the crawler's Parquet tables, raw JSON archives and board fetching."""
