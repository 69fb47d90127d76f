"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the jobs.

Each file reads the input tables by name and is written independently of the
Spark code, so the two do not share a mistake.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
