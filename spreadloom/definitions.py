"""Reference definitions of the queries in plain DuckDB SQL.

Each definition is stored in ``sql/<query>.sql`` next to the query's module. It is written for clarity rather
than scale, and serves as an independent reference implementation for the tests to compare against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
# Common table expressions (CTEs) available to every definition.
_SHARED_SQL_FILES = (
    _PACKAGE_DIR / "sources" / "sql" / "standard_rows.sql",
    _PACKAGE_DIR / "plans" / "sql" / "spread_bar_batches.sql",
)


def has_sql_definition(query: Callable) -> bool:
    return _get_sql_path(query).exists()


def load_sql_definition(query: Callable) -> str:
    """Return the query's reference SQL as a single statement over views named after the landing tables."""
    shared_ctes = ",\n".join(path.read_text() for path in _SHARED_SQL_FILES)
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{_get_sql_path(query).read_text()})"


def _get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
