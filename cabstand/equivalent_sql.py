"""Reference DuckDB SQL for each query, used as documentation and to validate results.

A query's SQL is stored in ``sql/<function name>.sql`` next to its module. ``{{name}}`` is a
placeholder for the subquery in ``operators/sql/<name>.sql``. The SQL expects each input table to be
registered under its own name, and is written for clarity rather than scale.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SUBQUERY_DIR = Path(__file__).parent / "operators" / "sql"


def get_sql_path(query: Callable) -> Path:
    """Return the path to a query function's SQL file, which may not exist."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def load_sql(query: Callable) -> str:
    """Load a query function's SQL with all subquery placeholders expanded."""
    return _expand_subqueries(get_sql_path(query))


def _expand_subqueries(path: Path) -> str:
    def render_subquery(match: re.Match) -> str:
        return f"(\n{_expand_subqueries(_SUBQUERY_DIR / f'{match[1]}.sql')})"

    return re.sub(r"\{\{(\w+)\}\}", render_subquery, path.read_text(encoding="utf-8"))
