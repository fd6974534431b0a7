"""Data quality checks on the raw feeds, to run before relying on a load or a report."""
