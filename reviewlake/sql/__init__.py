"""DuckDB SQL stating what some queries return, one ``<query>.sql`` file per query.

The SQL runs over the input tables registered as views under their own
names; the tests compare each query with its SQL.
"""

from __future__ import annotations

from importlib import resources


def load_sql() -> dict[str, str]:
    """Query name -> SQL text for every ``.sql`` file of this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
