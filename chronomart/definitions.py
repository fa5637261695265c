"""Reference SQL definitions used to validate query results with DuckDB.

Each definition is stored in the `sql` directory next to its query and reads the source tables by name.
They implement the business rules literally and are not optimised. A `-- uses: a, b` line declares
dependencies on other definitions, which are read as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for `name`."""
    return name in _load_statements()


def get_definition(name: str) -> str:
    """Return the definition `name` as a self-contained query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_load_statements()[dep]})"
        for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name` itself."""
    direct_deps = [
        dep.strip()
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(",")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
