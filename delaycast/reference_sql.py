"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file lives beside the plans that compute the job. Files
that start with a comma continue the shared ``_flight_base.sql`` prefix (more
CTEs); files that start with SELECT may also use it. The SQL is written for
an engine with tables ``flights``, ``weather`` and ``airports`` registered as
views, and is used by the tests to check the Spark jobs row for row.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "plans"


def reference_sql(name: str) -> str:
    body = (_HERE / f"{name}.sql").read_text()
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip()
    base = (_HERE / "_flight_base.sql").read_text()
    base = "\n".join(ln for ln in base.splitlines() if not ln.lstrip().startswith("--")).strip()
    if body.startswith(","):
        return base + "\n" + body
    if "FROM flights" in body or "FROM weather" in body or body.upper().startswith("WITH"):
        return body
    return base + "\n" + body


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
