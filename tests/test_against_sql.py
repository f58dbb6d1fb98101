"""Every job with a SQL statement of its result gives the same rows as DuckDB."""

from __future__ import annotations

import pytest

from docmirror.jobs import acks, audits, cycles, history, planning, receiver, sync
from docmirror.jobs.sqlfiles import statements
from tests.sql_check import mismatch

JOBS = {
    name: getattr(module, name)
    for module in (acks, audits, cycles, history, planning, receiver, sync)
    for name in dir(module)
    if name in statements() and getattr(module, name).__module__ == module.__name__
}


def test_every_statement_has_a_job():
    assert set(statements()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    problem = mismatch(JOBS[name](spark, folder), folder, statements()[name])
    assert problem is None, problem
