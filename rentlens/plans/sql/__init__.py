"""DuckDB SQL reference implementations of the named queries, used by the tests.

Each file contains one SELECT over the input tables. A first line such as ``-- uses: a, b``
declares its dependencies: the other files that it reads as tables.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def _read_sql(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    header = re.match(r"-- uses: (.+)", _read_sql(name))
    dependencies = header[1].split(", ") if header else []
    graph = {name: dependencies}
    for dependency in dependencies:
        graph |= _build_dependency_graph(dependency)
    return graph


def names() -> list[str]:
    """Return the sorted names of all SQL statements, both queries and shared intermediate steps."""
    entries = files(__package__).iterdir()
    return sorted(
        e.name.removesuffix(".sql") for e in entries if e.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build the SQL statement for ``name``, with its transitive dependencies as CTEs."""
    steps = TopologicalSorter(_build_dependency_graph(name)).static_order()
    ctes = ",\n".join(f"{step} AS MATERIALIZED (\n{_read_sql(step)})" for step in steps)
    return f"WITH {ctes}\nSELECT * FROM {name}"
