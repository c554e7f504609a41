"""Data sources and sinks: CSV files, Parquet snapshots and warehouse tables."""
