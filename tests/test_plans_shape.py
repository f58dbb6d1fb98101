"""Physical plans stay inside the JVM and never pair rows blindly."""

from __future__ import annotations

import pytest

from docmirror.jobs import acks, audits, cycles, history, planning, receiver

BATCH_JOBS = [
    planning.plan_sync, planning.build_commands, planning.attach_content, cycles.cycle_plans,
    receiver.read_commands, acks.render_notes, audits.document_drift, audits.removed_accounts,
    history.listing_health, history.fetch_health,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(planning.plan_sync(spark, sf001))
    assert "data_limit" not in text and "used_traffic" not in text


@pytest.mark.parametrize("job", [planning.plan_sync, planning.latest_content, cycles.cycle_plans], ids=lambda j: j.__name__)
def test_bodies_are_hashed_before_any_sort_or_exchange(spark, sf001, job):
    lines = plan_text(job(spark, sf001)).splitlines()
    assert not [line for line in lines if "body#" in line and ("Sort " in line or "Exchange " in line)]
    hashes = [at for at, line in enumerate(lines) if "md5(" in line]
    moves = [at for at, line in enumerate(lines) if "Sort [" in line or "SortAggregate" in line]
    assert hashes and all("Project" in lines[at] for at in hashes) and max(hashes) > min(moves, default=-1)
