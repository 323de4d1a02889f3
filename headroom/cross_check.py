"""Independent DuckDB SQL reference implementations that the tests compare each job against.

Each `.sql` file sits next to the code it reimplements. A file's `-- uses:` line lists the files it
depends on. A `name=other` entry substitutes the file `other` for `name` throughout the query.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

# Jobs whose reference SQL file has a different name.
SQL_ALIASES = {
    "join_limits_balances": "exposure_report",
    "order_by_customer": "limit_summary",
    "stream_delivery_sessions": "delivery_sessions",
    "stream_limit_breaches": "limit_breaches",
    "stream_limit_summary": "limit_summary",
    "stream_loan_balances": "loan_balances",
    "stream_overdue_matches": "overdue_matches",
    "stream_statement_files": "file_receipts",
    "union_limit_branches": "limit_totals_by_kind",
    "write_report": "exposure_report",
}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_cross_check(job_name: str) -> bool:
    return SQL_ALIASES.get(job_name, job_name) in _find_sql_files()


def load_cross_check_sql(job_name: str) -> str:
    """Build a job's reference query over the input tables, inlining its dependencies as CTEs."""
    query_name = SQL_ALIASES.get(job_name, job_name)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, file_stem: str) -> None:
        if cte_name in ctes:
            return
        sql = _find_sql_files()[file_stem].read_text(encoding="utf-8")
        for dependency in " ".join(
            re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE)
        ).split():
            dependency_name, _, override = dependency.partition("=")
            add_cte(dependency_name, override or dependency_name)
        ctes[cte_name] = sql

    add_cte(query_name, query_name)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        + f"\nSELECT * FROM {query_name}"
    )
