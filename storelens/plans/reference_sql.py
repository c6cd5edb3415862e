"""DuckDB statements that state what some jobs return, used to test them.

Each ``sql/<name>.sql`` file is one statement over tables registered under
their own names. A file may start with ``-- needs: a, b``: the named files are
shared common table expressions (such as the feed load), placed in a ``WITH``
clause ahead of the statement.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


@cache
def reference_sql(name: str) -> str:
    """The complete statement for job ``name``."""
    text = _read(name)
    first = text.splitlines()[0] if text else ""
    body = _strip_comments(text)
    if not first.startswith("-- needs:"):
        return body
    ctes = [_strip_comments(_read(n.strip())) for n in first.split(":", 1)[1].split(",")]
    return "WITH\n" + ",\n".join(ctes) + "\n" + body


def available() -> list[str]:
    """Names of jobs that have a statement (shared expression files excluded)."""
    shared = {"store_facts", "week_changes", "completed_purchases", "week_store_kpis", "mrr_months", "conversion_touches",
              "two_date_segments"}
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in shared)
