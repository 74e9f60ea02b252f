"""DuckDB SQL reference implementations of the jobs, used to independently verify the Spark code.

Each `.sql` file is named after the result it computes, and references input tables and other
queries by name. The queries favour readability and correctness over performance.
"""

from __future__ import annotations

import re
from importlib import resources


def list_queries() -> list[str]:
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Build a self-contained SQL statement for `name`, including its dependencies as CTEs."""
    known_queries, ctes = set(list_queries()), {}

    def add_cte(cte_name: str) -> None:
        sql = (resources.files(__name__) / f"{cte_name}.sql").read_text(
            encoding="utf-8"
        )
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in known_queries and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
