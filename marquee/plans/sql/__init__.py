"""Expected results of the deterministic queries, stated as DuckDB SQL.

Each ``<query>.sql`` states what one query returns over the delivered tables
(registered as views under their names). It continues a shared prelude of
common table expressions (``prelude.sql``): parsed movie lines, silver movies,
current versions, cleaned dimensions and current links. Tests run the SQL in
DuckDB and compare it with the Spark query, as an independent formulation.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries with expected SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "prelude.sql")


def prelude() -> str:
    """The shared common table expressions, to be continued by a query body."""
    return _read("prelude.sql").rstrip() + "\n"


def expected_sql(query: str) -> str:
    """Complete DuckDB SQL for ``query``: the prelude followed by the query's body."""
    return prelude() + _read(f"{query}.sql")
