"""Reference SQL of the reports, one file per report, runnable on DuckDB over the tables.

Each file states in plain SQL what the report of the same name returns; tests run it next
to the Spark implementation and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of report ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reports that have reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
