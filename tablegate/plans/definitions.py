"""SQL reference definitions of job results.

A definition is a brute-force DuckDB query over the input tables, stored as ``<job>.sql`` next to the
job's code. It specifies the expected result, not the implementation. It can reference the shared
views in ``views`` and other jobs' definitions by name.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEW_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/*.sql")}


def get_sql_definition(job: Callable) -> str | None:
    """Return a job's definition as a self-contained query, or None if its result cannot be expressed in SQL."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.exists():
        return None
    sql = sql_path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in _resolve_view_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the views a query depends on, directly or transitively, in topological order."""
    views = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if name in _VIEW_FILES:
            body = _VIEW_FILES[name].read_text(encoding="utf-8")
            views |= {**_resolve_view_dependencies(body), name: body}
    return views
