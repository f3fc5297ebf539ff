"""Sources and sinks: Parquet tables, record files, topics, the search index."""
