"""Reference SQL for each report, in the DuckDB dialect, used to validate the Spark plans.

A SQL file can declare dependencies on other files in a comment: ``-- uses: first, second``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_definition(name: str) -> str:
    """Load the statement in ``sql/<name>.sql`` with all of its dependencies."""
    return prepend_dependency_ctes(_load_statements()[name])


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend the dependencies of ``statement`` as common table expressions."""
    dependencies = dict.fromkeys(_resolve_dependencies(statement))
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})" for name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def _resolve_dependencies(statement: str) -> list[str]:
    names = [
        name.strip()
        for line in _USES_PATTERN.findall(statement)
        for name in line.split(",")
    ]
    return [
        dep
        for name in names
        for dep in (*_resolve_dependencies(_load_statements()[name]), name)
    ]


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("**/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
