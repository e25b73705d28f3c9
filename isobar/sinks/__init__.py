"""Writers: Parquet tables, CSV lines, text files, JSON Lines, keyed tables."""
