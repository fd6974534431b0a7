"""Normalize a wide supply chain export into a small warehouse with delivery KPIs."""
