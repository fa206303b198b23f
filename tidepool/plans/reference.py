"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file in ``sql/`` is named for what it computes over the tables
``event_lines``, ``app_users``, ``landed_objects`` and ``run_requests`` with the
jobs' default parameters. Tests run them against the Spark jobs. Files that
start with ``,`` or use ``ids`` continue the shared ``_valid_lines`` prefix; those
that read ``note_lines`` continue ``_note_lines``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.lstrip().startswith(",") or " ids" in body:
        return (SQL_DIR / "_valid_lines.sql").read_text() + body
    if "FROM note_lines" in body:
        return (SQL_DIR / "_note_lines.sql").read_text() + body
    return body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
