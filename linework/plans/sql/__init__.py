"""DuckDB reference SQL for the queries of :mod:`linework.plans.runs`, one file per query.

Each file reads the raw tables as views named after them and returns the rows its query
must return. Tests compare each query with its SQL.
"""

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
