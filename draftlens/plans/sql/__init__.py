"""DuckDB reference queries that the tests use to compute the expected output of the built-in plans.

Each file is named after its plan, or after a step that several plans share. It reads the input tables
by name and declares its dependencies on other files in a ``-- uses:`` line. These queries favour
readability and correctness over performance.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> set[str]:
    """Return the names of all reference queries."""
    return {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement that includes all of the query's dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
