"""Analytical reports on attendance, competitors and the relationships between events."""
