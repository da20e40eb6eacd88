"""Reference SQL for the queries, written independently for DuckDB.

Each ``sql/<name>.sql`` file states one query over the raw input tables
registered as views under their own names. A first comment line
``-- uses: a, b`` names the other files it reads, in dependency order; they
are placed in front as common table expressions. Tests run these with
DuckDB and compare the results with the Spark queries.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_USES = "-- uses:"


@cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith(_USES):
            return [n.strip() for n in line[len(_USES):].split(",") if n.strip()]
    return []


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The complete DuckDB query for ``name``."""
    body = _text(name)
    deps = _uses(body)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).strip()}\n)" for d in deps)
    lines = [ln for ln in body.strip().splitlines() if not ln.startswith("--")]
    query = "\n".join(lines)
    if query[:15].upper() == "WITH RECURSIVE ":
        return f"WITH RECURSIVE {ctes},\n{query[15:]}"
    if query[:5].upper() == "WITH ":
        # The body's own common table expressions follow the shared ones.
        return f"WITH {ctes},\n{query[5:]}"
    return f"WITH {ctes}\n{query}"
