"""Reference implementations of each job in DuckDB SQL, used to test the Spark plans.

Each file contains one query and is named after its result. A query can reference input tables and
the results of other files by name. The queries favour clarity over performance.
"""

import re
from importlib.resources import files

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the named query."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained statement for the named query, with its dependencies as CTEs."""
    queries: dict[str, str] = {}

    def add_query(relation: str) -> None:
        sql = files(__name__).joinpath(f"{relation}.sql").read_text(encoding="utf-8")
        for dependency in _RELATION_PATTERN.findall(sql):
            if dependency not in queries and has_statement(dependency):
                add_query(dependency)
        queries[relation] = sql

    add_query(name)
    ctes = ",\n".join(f"{relation} AS (\n{sql})" for relation, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
