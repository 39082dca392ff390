"""Data sources and sinks: CSV exports, Parquet directories and warehouse tables."""
