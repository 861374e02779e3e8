"""Reference SQL of the jobs, for DuckDB over the raw source tables.

Each job with an exactly stated result has a ``<job>.sql`` file beside its
plan in ``haulstar/plans``: a final SELECT over the shared table expressions
of ``star_schema_ctes.sql`` (cleaned tables, shipment rows, dimensions and
facts written independently in DuckDB SQL). The tests run both and compare.
Source tables must be registered in DuckDB as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "plans"
SHARED = "star_schema_ctes"


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(job: str) -> str:
    """Full DuckDB query stating the result of ``job``."""
    ctes = _strip_comments((SQL_FOLDER / f"{SHARED}.sql").read_text())
    final = _strip_comments((SQL_FOLDER / f"{job}.sql").read_text())
    final = final.strip()
    if final[:5].upper() == "WITH ":
        return f"WITH {ctes.strip()},\n{final[5:]}"
    return f"WITH {ctes.strip()}\n{final}"


def oracle_queries() -> dict[str, str]:
    """Every job with reference SQL, mapped to its full DuckDB query."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_FOLDER.glob("*.sql"))
            if p.stem != SHARED}
