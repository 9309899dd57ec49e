"""Reference SQL of the reports, for checking the DataFrame plans.

Each ``sql/NAME.sql`` states in plain SQL (DuckDB dialect) what the report
NAME returns over the project's tables registered as views under their table
names. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of one report."""
    return resources.files("clicktrail.plans").joinpath("sql", f"{name}.sql").read_text(
        encoding="utf-8")


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    folder = resources.files("clicktrail.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
