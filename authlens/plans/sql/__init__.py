"""DuckDB statements that state, independently of the Spark jobs, what a report returns.

They read the tables of an export folder, and ``flagged`` and ``base``: the flagged attempts
and those that count as payments.  The test suite compares their results with the jobs.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The statement for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Jobs that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
