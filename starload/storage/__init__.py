"""Table storage backends: Parquet folders with atomic loads, and relational databases."""
