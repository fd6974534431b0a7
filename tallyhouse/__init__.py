"""Spark jobs that turn messy business exports into clean tables and reports."""

__version__ = "0.1.0"
