"""DuckDB SQL reference implementations of selected corpus jobs, used to verify results in tests."""

from importlib.resources import files


def load_query(name: str) -> str:
    """Load the query in ``<name>.sql``, which reads from the ``documents`` table."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
