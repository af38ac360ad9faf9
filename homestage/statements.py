"""Reference implementations of the jobs in DuckDB SQL, which tests compare job output against.

A job's statement is ``sql/<job>.sql`` in the job's package. It reads the tables of a data folder as views.
A ``-- with: a, b`` directive makes the shared subqueries ``model/sql/a.sql`` and ``b.sql`` available as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_SHARED_SQL_DIR = _ROOT / "model" / "sql"


def _files() -> dict[str, Path]:
    return {
        path.stem: path
        for path in sorted(_ROOT.glob("*/sql/*.sql"))
        if path.parent != _SHARED_SQL_DIR
    }


def _resolve_subqueries(sql: str) -> dict[str, str]:
    """Recursively load the shared subqueries that ``sql`` requires, in dependency order."""
    subqueries: dict[str, str] = {}
    for directive in re.findall(r"^-- with: (.+)$", sql, re.MULTILINE):
        for name in directive.split(", "):
            subquery = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            subqueries |= {**_resolve_subqueries(subquery), name: subquery}
    return subqueries


def inline_subqueries(sql: str) -> str:
    """Return ``sql`` with its shared subqueries prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{subquery})"
        for name, subquery in _resolve_subqueries(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def list_statement_names() -> list[str]:
    """Return the names of the jobs that have a reference SQL statement."""
    return list(_files())


def load_statement(job: str) -> str:
    return inline_subqueries(_files()[job].read_text(encoding="utf-8"))
