"""Data quality checks for the sources and the warehouse: validation, reconciliation and audits."""
