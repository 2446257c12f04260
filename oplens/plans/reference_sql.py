"""Reference SQL of the jobs, for checking them with an independent engine.

Each ``sql/<job>.sql`` file states in plain SQL (DuckDB dialect, over the
input tables registered under their names) what the job of that name
returns. Jobs without a closed-form SQL statement have no file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    folder = resources.files("oplens.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
