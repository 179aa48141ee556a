"""DuckDB SQL reference definitions of the queries. The input tables must be registered under their names."""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIR = files(__package__) / "sql"


def list_defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_query_sql(query_name: str) -> str:
    """Load a query's SQL as one self-contained statement."""
    return prepend_shared_views(
        (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    )


def prepend_shared_views(statement: str, *extra_dirs: Traversable) -> str:
    """Prepend the shared views that a statement references as CTEs, loaded from ``sql/views`` or ``extra_dirs``."""
    ctes = [
        f"{name} AS (\n{prepend_shared_views(view_file.read_text(encoding='utf-8'), *extra_dirs)})"
        for name in sorted(set(re.findall(r"\b(?:FROM|JOIN) (\w+)", statement)))
        for view_dir in (_SQL_DIR / "views", *extra_dirs)
        if (view_file := view_dir / f"{name}.sql").is_file()
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})\n"
        if ctes
        else statement
    )
