"""DuckDB statements stating what some jobs return, kept beside the job code
(``plans/sql``, ``operators/sql``) and used by the test suite to check the
Spark jobs over the same Parquet tables registered as views."""

from __future__ import annotations

from importlib import resources


def statement(package: str, name: str) -> str:
    """The SQL text of ``shopflow/{package}/sql/{name}.sql``."""
    return resources.files(f"shopflow.{package}").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
