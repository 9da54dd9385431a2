"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

The tests compare each query with its reference statement. A statement reads the input tables by name, and may
reference another statement's result by its file name.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the names of all SQL statements, including helper statements."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Build a runnable SQL statement with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, set(names()), ctes)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _collect_ctes(name: str, known_names: set[str], ctes: dict[str, str]) -> None:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if dependency in known_names and dependency not in ctes:
            _collect_ctes(dependency, known_names, ctes)
    ctes[name] = sql
