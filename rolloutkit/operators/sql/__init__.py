"""Reference SQL, one file per query, stating its result independently of the Spark plan.

The files are written for DuckDB over the same tables registered as views
under their own names; the tests run them and compare results with the jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
