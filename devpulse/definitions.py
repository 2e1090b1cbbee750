"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores them in its `sql` directory, named after the query. They specify the expected
results and are not optimised for scale. The tests validate the Spark code against them.
"""

import re
from importlib.resources import files

# Shared CTEs in `devpulse/operators/sql`, in dependency order: each may reference earlier ones.
SHARED_RELATIONS = (
    "flat_events",
    "bots",
    "language_entries",
    "next_language_entries",
    "language_events",
    "daily_language_series",
    "checked_lines",
    "valid_lines",
)


def definition(package: str, name: str) -> str:
    """Return the named query as one SQL statement that depends only on the dataset's tables."""
    return with_shared_relations(_read(package, name))


def with_shared_relations(query: str) -> str:
    """Prepend CTEs for the shared relations that a query references, directly or transitively."""
    ctes: list[str] = []
    for relation in reversed(SHARED_RELATIONS):
        if re.search(rf"\b{relation}\b", "\n".join([query, *ctes])):
            ctes.insert(0, f"{relation} AS (\n{_read('devpulse.operators', relation)})")
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"


def _read(package: str, name: str) -> str:
    return files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
