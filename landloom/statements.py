"""DuckDB reference queries for some jobs. Each is stored next to its job, and tests check that the results match."""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(_SQL_FILES)


def read_statement(job_name: str) -> str:
    """Read a job's reference query, which expects views named after the input tables."""
    return _SQL_FILES[job_name].read_text(encoding="utf-8")
