"""Reference SQL (DuckDB dialect) stating what some jobs return, one file
per job, over views named after the tables. Used by the tests to check the
Spark jobs against an independent formulation."""

from __future__ import annotations

from importlib import resources


def load_all() -> dict[str, str]:
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
