"""Reference SQL for each query, used to validate the Spark jobs against a second engine.

The statements use the DuckDB dialect and reference tables by name. Each file is named after its query
and stored in the ``sql`` directory of that query's package. Files whose names start with an
underscore contain shared CTEs, which a statement includes with ``${_name}``.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def expand_includes(sql: str) -> str:
    """Recursively replace each ``${name}`` with the contents of that SQL file."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: expand_includes(_SQL_FILES[match[1]].read_text("utf-8")),
        sql,
    )


def load_statements() -> dict[str, str]:
    """Return the fully expanded SQL for each query that has a reference statement, keyed by query name."""
    return {
        name: expand_includes(f"${{{name}}}")
        for name in _SQL_FILES
        if not name.startswith("_")
    }
