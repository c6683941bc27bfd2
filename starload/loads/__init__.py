"""Warehouse load jobs. Each job is atomic and idempotent."""
