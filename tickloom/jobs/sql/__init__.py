"""Reference DuckDB queries that define each job's expected output from the input tables.

The queries are written for clarity rather than scale, and the tests compare each with its job's output. A file may
begin with `-- uses: a, b` to declare dependencies on files in `shared/`, which it can then query as tables.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_jobs_with_sql() -> list[str]:
    """Return the names of the jobs that have an exact SQL reference query."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def statement(job_name: str) -> str:
    return with_shared_ctes((_SQL_DIR / f"{job_name}.sql").read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Return `query` as a single statement, with its shared dependencies included as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        uses_match = re.match(r"-- uses: (.*)", sql)
        for name in uses_match[1].split(", ") if uses_match else []:
            if name not in ctes:
                body = (_SQL_DIR / "shared" / f"{name}.sql").read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = f"{name} AS MATERIALIZED (\n{body})"

    collect_dependencies(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query})" if ctes else query
    )
