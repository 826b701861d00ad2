"""DuckDB reference SQL for the reports, used to test the Spark jobs.

Each ``<query>.sql`` file continues the common table expressions of
``page_views.sql`` (staging rows and de-duplicated page views) with the report's
own steps, over tables registered under their input names.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The full statement for report ``name``: page-view CTEs, then the report."""
    return (HERE / "page_views.sql").read_text() + (HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "page_views")
