"""Reference implementations of the relational jobs in plain DuckDB SQL, over views named after the input tables.

The statements share no code with the jobs, so they validate the results independently.
"""

from importlib.resources import files


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text()


def with_checked_rows_ctes(query: str) -> str:
    """Build a complete statement by prepending the CTEs in ``checked_rows.sql`` to ``query``."""
    return f"{_read_sql('checked_rows')}\nSELECT * FROM (\n{query})"


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` as a complete statement, including the shared CTEs."""
    return with_checked_rows_ctes(_read_sql(name))
