"""Data sources: JSON Lines files, Parquet tables, streaming file sources and Kafka topics."""
