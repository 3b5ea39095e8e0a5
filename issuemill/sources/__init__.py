"""Data sources and sinks: input tables, the store, CSV files and archive shards."""
