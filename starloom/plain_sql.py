"""Load the reference SQL queries used to cross-check job results on DuckDB.

Each query is in the ``sql`` folder next to its job. ``{{name}}`` includes another SQL file.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def read_sql(path: Path) -> str:
    """Read a SQL file and recursively expand its ``{{name}}`` includes."""
    text = path.read_text(encoding="utf-8").rstrip()
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_named_query(match[1]), text)


def load_named_query(name: str) -> str:
    """Load a query by name. The query expects views with the same names as the tables."""
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return read_sql(path)
