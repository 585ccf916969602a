"""The analytics jobs. Every job takes ``(spark, data)``, where ``data`` is a folder of raw
tables or a :class:`brewlens.sources.CafeTables`, and returns a lazy DataFrame.

Each report with an exact definition has a DuckDB statement of the same result beside
its code (``<report>.sql``) that the tests compare it with.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement of a report, kept beside the job as ``<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()
