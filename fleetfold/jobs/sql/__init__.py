"""Reference implementations of the jobs in DuckDB SQL, used by the tests to verify results.

Each ``<name>.sql`` file holds one query over the source tables. It may select from other reference
queries by declaring them on its first line, as in ``-- uses: a, b``. Use ``a as b`` to override
query b with query a.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    """Check whether a job has a reference SQL query."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained query with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _add_with_dependencies(name, ctes)
    definitions = ",\n".join(
        f'"{cte_name}" AS (\n{sql}\n)' for cte_name, sql in ctes.items()
    )
    return f'WITH {definitions}\nSELECT * FROM "{name}"'


def _read_sql_file(name: str) -> tuple[list[str], str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    if not sql.startswith(_USES_PREFIX):
        return [], sql
    header, _, sql = sql.removeprefix(_USES_PREFIX).partition("\n")
    return [dependency.strip() for dependency in header.split(",")], sql


def _add_with_dependencies(name: str, ctes: dict[str, str]) -> None:
    dependencies, sql = _read_sql_file(name)
    for dependency in dependencies:
        query_name, _, alias = dependency.partition(" as ")
        # Nest a query with overrides as a self-contained statement so they apply only to it.
        if alias or any(" as " in nested for nested in _read_sql_file(query_name)[0]):
            ctes[alias or query_name] = build_statement(query_name)
        elif query_name not in ctes:
            _add_with_dependencies(query_name, ctes)
    ctes[name] = sql
