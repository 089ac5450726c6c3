"""Sources and sinks: the paginated API, page files, Parquet tables and relational databases."""
