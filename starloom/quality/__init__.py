"""Data quality checks for deliveries, loads and warehouse tables."""
