"""Cleaning and customer spend reports for manually entered order files."""
