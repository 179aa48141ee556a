"""Reference DuckDB SQL for the exact corpus queries. The SQL expects the input tables to be registered by name."""

from importlib.resources import files


def load_query_sql(query_name: str) -> str:
    """Load a query's SQL statement from the package's ``sql`` directory."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
