"""Reference SQL for jobs whose result SQL can state: each ``<job>.sql`` file computes what
the job of that name returns, over the landed tables registered as views under their
names. Tests run it on DuckDB and compare it with the Spark job."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
