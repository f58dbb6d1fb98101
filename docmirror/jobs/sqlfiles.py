"""Access to the SQL statements kept beside the jobs."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL file ``<name>.sql`` next to the job modules."""
    return (_HERE / f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    """Every job that has a SQL statement of its result, by job name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
