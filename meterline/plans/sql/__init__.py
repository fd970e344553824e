"""Expected-result SQL, for DuckDB, stating what some queries return.

Each ``<query>.sql`` file reads the input tables as views under their own
names and returns the rows the query of that name must return.  The tests
compare the Spark queries with them.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Map of query name to the SQL text of its expected result."""
    folder = resources.files(__name__)
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
