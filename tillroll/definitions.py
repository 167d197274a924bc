"""Reference SQL definitions of the jobs, used to validate results against a second engine (DuckDB).

Each job that can be expressed in SQL has a ``<job>.sql`` file next to its code. A ``-- uses: a, b`` directive lists
the other definitions it reads as tables. A ``-- input: table = c`` directive replaces an input table with the
definition ``c``.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INPUT_PATTERN = re.compile(r"^-- input: (\w+) = (\w+)$", re.MULTILINE)


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    dependencies = [
        dependency
        for line in _USES_PATTERN.findall(_files()[name])
        for dependency in line.split(", ")
    ]
    graph = {name: dependencies}
    for dependency in dependencies:
        graph.update(_build_dependency_graph(dependency))
    return graph


def has_definition(name: str) -> bool:
    return name in _files()


def build_definition_sql(name: str) -> str:
    """Build a self-contained query that computes ``name`` from the input tables, with its dependencies as CTEs."""
    steps = {
        step: _files()[step]
        for step in TopologicalSorter(_build_dependency_graph(name)).static_order()
    }
    input_overrides = {
        table: build_definition_sql(source)
        for sql in steps.values()
        for table, source in _INPUT_PATTERN.findall(sql)
    }
    ctes = ",\n".join(
        f"{table} AS (\n{sql})" for table, sql in (input_overrides | steps).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
