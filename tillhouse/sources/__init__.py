"""Data sources and sinks: broker topics, Parquet tables and the warehouse directory."""
