"""Reference SQL statements for validating query results with DuckDB.

Each package stores its statements in its own `sql` directory. A statement reads the input tables by
name and can include another statement as a subquery with `${name}`.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)\}")


def statement_files() -> dict[str, Path]:
    """Return a mapping of statement names to SQL file paths."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def statement(name: str) -> str:
    """Return the named SQL statement with its includes expanded recursively."""
    sql = statement_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{statement(match[1])})", sql)
