"""Reference implementations of the named queries in DuckDB SQL.

The statements favor simplicity over scalability, and the tests compare their results with those of
the Spark jobs. ``sql/NAME.sql`` implements the query ``NAME``. A first-line directive such as
``-- uses: points, counter_steps`` lists other SQL files to include as common table expressions.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether a query has reference SQL; approximate queries and ML models have none."""
    return _sql_path(name).is_file()


def load_statement(name: str) -> str:
    """Return a query's SQL with all of its dependencies included as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """List a statement's direct and transitive dependencies, followed by the statement itself."""
    first_line = _read_sql(name).partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_DIRECTIVE).split(",")
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    return [
        *(
            dep
            for direct_dep in direct_deps
            for dep in _resolve_dependencies(direct_dep.strip())
        ),
        name,
    ]


def _sql_path(name: str):
    return files(__package__) / "sql" / f"{name}.sql"


def _read_sql(name: str) -> str:
    return _sql_path(name).read_text(encoding="utf-8")
