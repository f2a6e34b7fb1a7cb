"""Reference SQL for the queries with exact results, in DuckDB's dialect.

The statements favour clarity over scalability; the tests compare each query against the SQL file
of the same name. A first line `-- uses: a, b` includes other files as common table expressions.
"""

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def list_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL file."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def _load_with_dependencies(name: str) -> dict[str, str]:
    query_file = files(__name__) / f"{name}.sql"
    sql = (
        query_file
        if query_file.is_file()
        else files(__name__) / "shared" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    sql_by_name = {}
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.partition("\n")[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            sql_by_name |= _load_with_dependencies(dependency.strip())
    return sql_by_name | {name: sql}


def build_statement(name: str) -> str:
    """Build the complete SQL statement for a query. It expects views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
