"""Reference SQL that defines each job's expected output, used to validate the job with DuckDB.

A job's SQL is stored in ``sql/<job>.sql`` next to its module. A ``-- uses: a, b`` line includes
shared CTEs from ``operators/sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_CTE_DIR = Path(__file__).parent / "operators" / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_sql_path(job: Callable) -> Path:
    """Return the path to the job's SQL file, which may not exist."""
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def build_job_sql(job: Callable) -> str:
    """Combine the job's SQL and its CTEs into a single statement over the input tables."""
    query = get_sql_path(job).read_text(encoding="utf-8")
    ctes = {}
    _collect_ctes(query, ctes)
    if not ctes:
        return query
    cte_clauses = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM (\n{query})"


def _collect_ctes(query: str, ctes: dict[str, str]) -> None:
    for names in _USES_PATTERN.findall(query):
        for name in names.split(", "):
            cte_sql = (_CTE_DIR / f"{name}.sql").read_text(encoding="utf-8")
            _collect_ctes(cte_sql, ctes)
            ctes.setdefault(name, cte_sql)
