"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``<name>.sql`` file beside the operators computes the result of the job of
the same name over the input tables registered as views, by a different
method where possible (recursive CTEs, ASOF joins).  Tests compare the Spark
jobs with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators"


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


# Stream jobs whose final result, once the input has been read to its end and
# every tick is closed, is the result of a batch job (stream -> batch).
STREAM_EQUALS_BATCH = {
}


def all_sql() -> dict[str, str]:
    sql = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    sql.update({stream: sql[batch] for stream, batch in STREAM_EQUALS_BATCH.items()})
    return sql
