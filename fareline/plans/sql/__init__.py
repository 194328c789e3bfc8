"""DuckDB statements stating what a query returns, over tables registered as
views under their own names.  They are brute-force restatements (no scans,
no buckets) used to test the Spark plans."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The statement for one query, by query name."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
