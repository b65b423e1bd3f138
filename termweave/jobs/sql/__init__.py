"""Reference implementations of some jobs in plain DuckDB SQL, over views named after the input tables.

The statements document the expected results and let tests verify them on a second engine. DuckDB uses
simpler rules for lowercasing and accent stripping, so results match only for Latin, Cyrillic and Chinese text.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def load_statement(name: str) -> str:
    """Load a job's SQL statement, recursively replacing each ``-- include: other`` with the statement ``other``."""
    text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"-- include: (\w+)", lambda match: load_statement(match[1]), text)


def list_sql_jobs() -> list[str]:
    """List the jobs that have a SQL statement, skipping shared fragments (files with a leading underscore)."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in _SQL_DIR.iterdir()
        if not path.name.startswith("_")
    )
