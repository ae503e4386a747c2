"""Plain SQL statements of what some jobs return, for testing the jobs.

Each ``<name>.sql`` file states, over the raw source tables registered as views
under their own names, the rows one job returns.  They are written for DuckDB,
an independent engine, so a test that compares the two catches mistakes in
either.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
