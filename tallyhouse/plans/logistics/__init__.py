"""Logistics reports on shipments, routes and on-time delivery by warehouse and driver."""
